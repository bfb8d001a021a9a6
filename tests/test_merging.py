"""Merges, history and loads over made-up shop rows, and merges against a replay of the log record by record."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from oracle import assert_same
from shop_builder import change, shop_folder, user_payload

from shoplane.operators.rules import RuleViolation
from shoplane.plans import loading, merging
from shoplane.schemas import BY_REPLICA, FOREIGN_KEYS, SHOP_TABLES
from shoplane.sources.tables import ShopData

T0 = dt.datetime(2026, 1, 1)
D = Decimal
LINKS = sorted({column for _, column, _ in FOREIGN_KEYS})


def _user(n, email=None, tier="gold"):
    return (n, "Ann", "Lee", email or f"u{n}@example.com", "+15550100", T0, tier)


def _order(n, user, status="pending"):
    return (n, user, T0, D("5.00"), status, None)


def _image(table, row):
    return json.loads(json.dumps(dict(zip(SHOP_TABLES[table].columns, row)), default=str))


def _replayed(spark, source):
    """Keys and foreign keys of all rows after applying the pending changes one after the other."""
    data = ShopData(spark, source)
    rows = {r: {x[s.key]: x.asDict() for x in data(r).collect()} for r, s in BY_REPLICA.items()}
    log = [(r.change_id, n, r) for n, df in enumerate((data.category_log, data.audit_log)) for r in df.collect()]

    def remove(table, key):
        rows[table].pop(key, None)
        for child, column, parent in FOREIGN_KEYS:
            for other in [k for k, row in rows[child].items() if parent == table and row[column] == key]:
                if child == parent:
                    rows[child][other][column] = None
                elif other in rows[child]:
                    remove(child, other)

    for _, _, record in sorted(log, key=lambda x: x[:2]):
        spec = SHOP_TABLES.get(record.table_name)
        image = record.old_data if record.operation == "DELETE" else record.new_data
        if record.is_processed is not False or spec is None or image is None:
            continue
        try:
            image = json.loads(image)
        except ValueError:
            continue
        if not isinstance(image, dict) or not isinstance(image.get(spec.key), int):
            continue
        if record.operation == "DELETE":
            remove(spec.replica, image[spec.key])
        else:
            rows[spec.replica][image[spec.key]] = image
    return sorted(
        (table, key, *[str(row.get(c)) for c in LINKS]) for table, found in rows.items() for key, row in found.items()
    )


def _merged(df):
    return sorted((r.table_name, r.row_key, *[str(r[c]) for c in LINKS]) for r in df.collect())


@pytest.fixture
def shop(spark):
    def delete(n, table, row):
        return change(n, table, "DELETE", None, _image(table, row))

    def put(n, table, row, operation="INSERT"):
        return change(n, table, operation, _image(table, row))

    return shop_folder(spark, {
        "rep_users": [_user(1), _user(2), _user(3)],
        "rep_orders": [_order(10, 1), _order(11, 2), _order(12, 3), _order(13, 99)],
        "rep_categories": [(1, "a", None), (2, "b", 1), (3, "c", 2)],
        "rep_products": [(5, "p", None, 1, D("1.00"), 1, T0), (6, "q", None, 2, D("1.00"), 1, T0)],
        "rep_orderdetails": [(n, 9 + n, 5 + n % 2, 1, D("1.00"), D("1.00")) for n in range(1, 5)],
        "rep_reviews": [(1, 2, 5, 4, "fine", T0), (2, 3, 6, 4, None, T0)],
        "audit_log": [
            put(2, "orders", _order(10, 2), "UPDATE"),       # leaves user 1 before 1 goes
            delete(3, "users", _user(1)),
            delete(5, "users", _user(3)),                    # takes order 12, its line and review 2
            put(6, "orders", _order(12, 3, "Shipped")),      # comes back after its user went
            put(7, "users", _user(3, tier="Silver")),
            put(8, "orders", _order(11, 99), "UPDATE"),
            delete(9, "users", _user(99)),                   # never stored, yet named by orders 11 and 13
            change(10, "users", "INSERT", {"user_id": None}),
            change(11, "wishlists", "INSERT", {"wish_id": 1}),
            change(12, "users", "DELETE", None, _image("users", _user(2)), processed=True),
        ],
        "category_log": [delete(9, "productcategories", (1, "a", None)), put(20, "productcategories", (4, "d", 1))],
    })


def test_merge_equals_a_replay(spark, shop):
    merged = merging.replica_merge_all_tables_job(spark, shop)
    assert _merged(merged) == _replayed(spark, shop)
    rows = {(r.table_name, r.row_key): r for r in merged.collect()}
    assert ("rep_orders", 10) in rows and ("rep_orders", 11) not in rows and ("rep_orders", 13) not in rows
    assert rows["rep_orders", 12].status == "shipped" and rows["rep_users", 3].loyalty_status == "silver"
    assert rows["rep_categories", 2].parent_category_id is None and rows["rep_categories", 4].parent_category_id == 1


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_merge_of_whole_tables_equals_a_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert _merged(merging.replica_merge_all_tables_job(spark, root)) == _replayed(spark, root)


def test_a_stopped_merge_is_repeated_with_the_same_result(spark, shop, monkeypatch):
    target, write = tempfile.mkdtemp(), merging.write_batch

    def stop_at_acks(df, base, seq):
        if base.endswith("acks"):
            raise RuntimeError("stopped")
        write(df, base, seq)

    def keys(tables):
        return {name: sorted(r[0] for r in df.collect()) for name, df in tables.items()}

    stored = keys(merging.merged_tables(spark, shop, target))
    monkeypatch.setattr(merging, "write_batch", stop_at_acks)
    with pytest.raises(RuntimeError):
        merging.merge_pending_changes(spark, shop, target)
    assert keys(merging.merged_tables(spark, shop, target)) == stored  # readers still see the tables before
    monkeypatch.undo()
    merged = keys(merging.merge_pending_changes(spark, shop, target))
    assert merged == keys(merging.merge_pending_changes(spark, shop, tempfile.mkdtemp()))
    assert keys(merging.merge_pending_changes(spark, shop, target)) == merged  # nothing is pending any more
    unread = merging.read_batches(spark, f"{target}/quarantine", merging.KEYED_CHANGES)
    assert sorted(r.change_id for r in unread.collect()) == [10, 11]


def test_captured_changes_lead_from_the_old_tables_to_the_merged(spark, shop):
    records = merging.capture_snapshot_changes_job(spark, shop).collect()
    assert len({r.change_id for r in records}) == len(records)
    rows = {(s.name, x[s.key]) for r, s in BY_REPLICA.items() for x in ShopData(spark, shop)(r).collect()}
    for r in records:
        assert (r.old_data is None, r.new_data is None) == (r.operation == "INSERT", r.operation == "DELETE")
        assert ((r.table_name, r.row_key) in rows) == (r.operation != "INSERT")
        (rows.discard if r.operation == "DELETE" else rows.add)((r.table_name, r.row_key))
    merged = merging.replica_merge_all_tables_job(spark, shop).collect()
    assert rows == {(BY_REPLICA[r.table_name].name, r.row_key) for r in merged}


def test_history_matches_sql(spark, odd):
    assert_same(merging.row_version_history_job(spark, odd), merging.ROW_VERSION_HISTORY_SQL, odd)


def test_history_of_one_row(spark):
    a, b, c = (user_payload(1, f"{x}@example.com") for x in "abc")
    log = [change(1, "users", "UPDATE", b, a), change(4, "users", "DELETE", None, b), change(6, "users", "INSERT", c)]
    versions = merging.row_version_history_job(spark, shop_folder(spark, {"audit_log": log})).orderBy("version").collect()
    assert [(r.version, r.from_change, r.to_change, json.loads(r.row_data)) for r in versions] == [
        (1, None, 1, a), (2, 1, 4, b), (3, 6, None, c),
    ]


def test_load_rejects_dependants_at_every_level(spark):
    source = shop_folder(spark, {
        "rep_users": [_user(1), _user(2, "u1@example.com", "GOLD"), _user(3, "no-address"), _user(4, tier="tin")],
        "rep_orders": [_order(10, 1), _order(11, 2), _order(12, 3, "lost"), _order(13, None)],
        "rep_categories": [(1, "a", None), (2, "b", 1), (3, "c", 4), (4, "d", 3), (5, "x" * 101, None), (6, "e", 5), (7, "f", 6)],
        "rep_products": [(5, "p", None, 2, D("1.00"), 1, T0), (6, "q", None, 7, D("1.00"), 1, T0), (7, "r", None, None, D("1.00"), 1, T0)],
        "rep_orderdetails": [(1, 10, 5, 1, D("1.00"), D("1.00")), (2, 11, 5, 1, D("1.00"), D("1.00")), (3, 10, 6, 0, D("1.00"), D("1.00"))],
    })
    target = tempfile.mkdtemp() + "/load"
    report = loading.load_shop_tables(spark, source, target).collect()
    assert all(r.accepted == (not r.failed_rules) for r in report)
    assert {(r.table_name[4:], r.row_key): r.failed_rules for r in report if not r.accepted} == {
        ("users", 2): ["unique"], ("users", 3): ["email"], ("users", 4): ["tier"],
        ("orders", 11): ["parent"], ("orders", 12): ["parent", "status"], ("orders", 13): ["required"],
        ("categories", 3): ["parent"], ("categories", 4): ["parent"], ("categories", 5): ["length"],
        ("categories", 6): ["parent"], ("categories", 7): ["parent"], ("products", 6): ["parent"],
        ("orderdetails", 2): ["parent"], ("orderdetails", 3): ["parent", "range"],
    }
    with pytest.raises(RuleViolation):
        loading.load_shop_tables(spark, source, f"{target}-strict", stop_at_bad_row=True)
