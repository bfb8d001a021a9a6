"""Replication tests over made-up change records and users."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shop_builder import change, shop_folder, user_payload

from shoplane.plans import replication as R
from shoplane.schemas import SHOP_TABLES

USER_ROW = (1, "Ann", "Lee", "a@example.com", None, dt.datetime(2026, 1, 1), "gold")


def _outcomes(store: R.ReplicaStore) -> dict[int, str]:
    return {r.change_id: r.outcome for r in store.outcomes().collect()}


def _applied(store: R.ReplicaStore) -> set[int]:
    return {k for k, v in _outcomes(store).items() if v == "applied"}


def _users(store: R.ReplicaStore) -> list[int]:
    return sorted(r.user_id for r in store.table(SHOP_TABLES["users"]).collect())


def test_second_batch_into_non_empty_replica(spark):
    src = shop_folder(spark, {
        "rep_users": [USER_ROW],
        "audit_log": [
            change(1, "users", "INSERT", user_payload(1, "a@example.com")),
            change(2, "users", "INSERT", user_payload(2, "b@example.com")),
        ],
    })
    store = R.ReplicaStore(spark, src, tempfile.mkdtemp())
    run = R.replicate_once(spark, R.ShopData(spark, src).audit_log, store)
    assert _outcomes(store) == {1: "already_present", 2: "applied"}
    assert _users(store) == [1, 2]
    assert {r.change_id for r in store.acked().collect()} == {1, 2}
    assert run.seq == 1
    # The same log again: everything is acknowledged, nothing changes.
    assert R.replicate_once(spark, R.ShopData(spark, src).audit_log, store) is None
    assert _users(store) == [1, 2]


def test_updates_and_deletes_are_skipped_counted_and_acknowledged(spark):
    src = shop_folder(spark, {
        "rep_users": [USER_ROW],
        "audit_log": [
            change(5, "users", "UPDATE", user_payload(1, "z@example.com"), user_payload(1, "a@example.com")),
            change(6, "users", "DELETE", None, user_payload(1, "a@example.com")),
        ],
    })
    store = R.ReplicaStore(spark, src, tempfile.mkdtemp())
    run = R.replicate_once(spark, R.ShopData(spark, src).audit_log, store)
    assert _outcomes(store) == {5: "skipped", 6: "skipped"}
    assert run.skipped == {("users", "UPDATE"): 1, ("users", "DELETE"): 1}
    assert {r.change_id for r in store.acked().collect()} == {5, 6}
    assert _users(store) == [1]


def test_late_commit_below_the_read_maximum_stays_pending(spark):
    first = change(1, "users", "INSERT", user_payload(2, "b@example.com"))
    third = change(3, "users", "INSERT", user_payload(3, "c@example.com"))
    late = change(2, "users", "INSERT", user_payload(4, "d@example.com"))
    src = shop_folder(spark, {"audit_log": [first, third]})
    target = tempfile.mkdtemp()
    store = R.ReplicaStore(spark, src, target)
    R.replicate_once(spark, R.ShopData(spark, src).audit_log, store)
    # Change 2 commits after the run read 1 and 3.
    src2 = shop_folder(spark, {"audit_log": [first, late, third]})
    log2 = R.ShopData(spark, src2).audit_log
    flags = {r.change_id: r.is_processed for r in R.acknowledge(log2, store.acked()).collect()}
    assert flags == {1: True, 2: False, 3: True}
    store2 = R.ReplicaStore(spark, src, target)
    R.replicate_once(spark, log2, store2)
    assert _outcomes(store2)[2] == "applied"
    assert _users(store2) == [2, 3, 4]


def test_superseded_and_case_blind_email_rules(spark):
    src = shop_folder(spark, {
        "rep_users": [USER_ROW],
        "audit_log": [
            change(10, "users", "INSERT", user_payload(5, "e@example.com")),
            change(11, "users", "INSERT", user_payload(5, "other@example.com")),
            change(12, "users", "INSERT", user_payload(6, "A@EXAMPLE.com")),      # stored, other case
            change(13, "users", "INSERT", user_payload(7, "New@example.com")),
            change(14, "users", "INSERT", user_payload(8, "new@example.com")),    # taken by 13
            change(15, "users", "INSERT", user_payload(9, "x@example.com", tier="Platinum")),
            change(16, "users", "INSERT", {"user_id": 10}),                       # missing required columns
            change(17, "users", "INSERT", None),                                  # no payload
            change(18, "wishlists", "INSERT", {"wish_id": 1}),                    # no replica table
        ],
    })
    store = R.ReplicaStore(spark, src, tempfile.mkdtemp())
    R.replicate_once(spark, R.ShopData(spark, src).audit_log, store)
    assert _outcomes(store) == {
        10: "applied", 11: "superseded", 12: "rejected", 13: "applied", 14: "rejected",
        15: "rejected", 16: "rejected", 17: "rejected", 18: "rejected",
    }
    quarantined = {r.change_id for r in R.read_batches(spark, store.path("quarantine"), R.T.StructType([
        R.T.StructField("change_id", R.T.LongType())])).collect()}
    assert quarantined == {12, 14, 15, 16, 17, 18}


def test_replica_form_of_applied_rows(spark):
    order = {
        "order_id": 70, "user_id": 1, "order_date": "2026-02-03T04:05:06.500000", "total_amount": 12.5,
        "status": "Completed", "delivery_date": "2026-02-04T00:00:00.499999",
    }
    src = shop_folder(spark, {"audit_log": [change(1, "orders", "INSERT", order)]})
    store = R.ReplicaStore(spark, src, tempfile.mkdtemp())
    R.replicate_once(spark, R.ShopData(spark, src).audit_log, store)
    row = store.table(SHOP_TABLES["orders"]).first()
    assert row.order_date == dt.datetime(2026, 2, 3, 4, 5, 7)
    assert row.delivery_date == dt.datetime(2026, 2, 4, 0, 0, 0)
    assert row.total_amount == Decimal("12.50")
    assert row.status == "completed"


def test_crash_before_acknowledging_is_repeated_without_duplicates(spark):
    src = shop_folder(spark, {
        "audit_log": [change(i, "users", "INSERT", user_payload(i, f"u{i}@example.com")) for i in range(1, 6)],
    })
    target = tempfile.mkdtemp()
    store = R.ReplicaStore(spark, src, target)
    log = R.ShopData(spark, src).audit_log
    with pytest.raises(RuntimeError):
        R.replicate_once(spark, log, store, fail_after_writes=True)
    assert store.acked().count() == 0
    R.replicate_once(spark, log, store)
    assert _users(store) == [1, 2, 3, 4, 5]
    assert set(_outcomes(store).values()) == {"applied"}


@pytest.mark.parametrize("batch_size", [1, 3, 1000])
def test_catch_up_does_not_depend_on_batch_size(spark, batch_size):
    rows = [
        change(1, "users", "INSERT", user_payload(1, "a@example.com", tier=None)),
        change(2, "users", "INSERT", {**user_payload(2, "b@example.com"), "email": None}),  # rejected
        change(3, "users", "INSERT", user_payload(2, "b2@example.com")),                   # superseded by 2
        change(4, "users", "INSERT", user_payload(1, "dup@example.com")),                  # superseded by 1
        change(5, "users", "INSERT", user_payload(3, "A@example.com")),                    # email taken by 1
        change(6, "users", "UPDATE", user_payload(1, "q@example.com"), user_payload(1, "a@example.com")),
        change(7, "users", "INSERT", user_payload(4, "d@example.com")),
    ]
    src = shop_folder(spark, {"audit_log": rows})
    single = R.ReplicaStore(spark, src, tempfile.mkdtemp())
    R.replicate_once(spark, R.ShopData(spark, src).audit_log, single)
    batched = R.catch_up(spark, src, tempfile.mkdtemp(), batch_size=batch_size, compact_every=2)
    assert _users(batched) == _users(single) == [1, 4]
    assert _applied(batched) == _applied(single) == {1, 7}


def test_replicate_match_sql_on_odd_rows(spark, odd):
    from oracle import assert_same

    result = R.replicate_changes_job(spark, odd)
    assert_same(result, R.REPLICATE_CHANGES_SQL, odd)


def test_pending_and_summary_match_sql(spark, sf001):
    from oracle import assert_same

    assert_same(R.pending_changes_job(spark, sf001), R.PENDING_CHANGES_SQL, sf001)
    assert_same(R.change_batch_summary_job(spark, sf001), R.CHANGE_BATCH_SUMMARY_SQL, sf001)
    assert_same(R.max_pending_change_id_job(spark, sf001), R.MAX_PENDING_CHANGE_ID_SQL, sf001)
    ids = [r.change_id for r in R.pending_changes_job(spark, sf001).collect()]
    assert ids == sorted(ids)


def test_compacting_twice_changes_nothing(spark, sf001):
    log = R.ShopData(spark, sf001).audit_log
    once = R.compact(log)
    twice = R.compact(once)
    assert once.count() == twice.count()
    assert once.where(F.col("is_processed").isNull() | ~F.col("is_processed")).count() == log.where(
        F.col("is_processed").isNull() | ~F.col("is_processed")
    ).count()


def test_stream_replication_matches_one_run(spark, sf0001):
    from shoplane.streaming.jobs import stream_replicate
    from shoplane.sources.tables import table_path

    single = R.replicate_changes_job(spark, sf0001)
    streamed = stream_replicate(spark, sf0001, table_path(sf0001, "audit_log"), tempfile.mkdtemp())
    a = sorted(tuple(r) for r in single.collect())
    b = sorted(tuple(r) for r in streamed.outcomes().select(*single.columns).collect())
    assert a == b
    assert os.path.isdir(streamed.path("_checkpoint"))


def test_compaction_keeps_the_replica_and_later_runs_correct(spark):
    first = [change(i, "users", "INSERT", user_payload(i, f"u{i}@example.com")) for i in range(1, 4)]
    later = first + [change(4, "users", "INSERT", user_payload(1, "again@example.com")),
                     change(5, "users", "INSERT", user_payload(5, "u5@example.com"))]
    src = shop_folder(spark, {"audit_log": first})
    target = tempfile.mkdtemp()
    store = R.ReplicaStore(spark, src, target)
    R.replicate_once(spark, R.ShopData(spark, src).audit_log, store)
    before = _users(store)
    store.compact()
    assert _users(store) == before == [1, 2, 3]
    src2 = shop_folder(spark, {"audit_log": later})
    store2 = R.ReplicaStore(spark, src, target)
    R.replicate_once(spark, R.ShopData(spark, src2).audit_log, store2)
    assert _outcomes(store2)[4] == "already_present"
    assert _users(store2) == [1, 2, 3, 5]
    store2.compact()
    assert _users(store2) == [1, 2, 3, 5]


def test_activity_merge_rewrites_only_touched_users(spark, sf0001):
    from shoplane.plans import marts
    from shoplane.streaming import jobs

    target = tempfile.mkdtemp()
    merged = jobs.merge_user_activity_increment_job(spark, sf0001, target)
    batches = R.read_batches(spark, f"{target}/mart", jobs.MART_ROWS)
    full = batches.where(F.col("seq") == 1).count()
    second = batches.where(F.col("seq") == 2)
    store = R.ReplicaStore(spark, sf0001, f"{target}/replication")
    touched = set()
    for name in ("users", "orders", "reviews"):
        spec = SHOP_TABLES[name]
        rows = R.read_batches(spark, store.path(f"replica/{spec.replica}"), spec.schema).collect()
        touched |= {r.user_id for r in rows if r.user_id is not None}
    assert {r.user_id for r in second.collect()} == touched
    assert second.count() < full
    rebuilt = marts.user_activity(
        store.table(SHOP_TABLES["users"]), store.table(SHOP_TABLES["orders"]), store.table(SHOP_TABLES["reviews"])
    )
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in rebuilt.collect())

    # Nothing new is pending: the next run leaves the mart as it is.
    again = jobs.merge_user_activity_increment_job(spark, sf0001, target)
    assert R.batch_seqs(spark, f"{target}/mart") == [1, 2]
    assert again.count() == rebuilt.count()


def test_a_run_returns_its_own_batch_only(spark):
    first = [change(1, "users", "INSERT", user_payload(1, "a@example.com"))]
    later = [*first, change(2, "users", "INSERT", user_payload(2, "b@example.com"))]
    target = tempfile.mkdtemp()
    source = shop_folder(spark, {"audit_log": first})
    logs = [R.ShopData(spark, shop_folder(spark, {"audit_log": rows})).audit_log for rows in (first, later, later)]
    runs = [sorted(r.change_id for r in R.replicate_changes(spark, source, target, log).collect()) for log in logs]
    assert runs == [[1], [2], []]


@pytest.mark.parametrize("per_file", [1, 3])
def test_stream_outcomes_do_not_depend_on_the_split(spark, per_file):
    from shoplane.streaming.jobs import stream_replicate

    log = [
        change(1, "users", "INSERT", user_payload(1, "other@example.com")),            # stored
        change(2, "users", "INSERT", user_payload(2, "b@example.com")),
        change(3, "users", "INSERT", user_payload(2, "again@example.com")),            # after 2
        change(4, "users", "INSERT", user_payload(3, "x@example.com", tier="Tin")),
        change(5, "users", "INSERT", user_payload(3, "y@example.com")),                # after the rejected 4
        change(6, "users", "UPDATE", user_payload(2, "c@example.com"), user_payload(2, "b@example.com")),
        change(7, "users", "INSERT", user_payload(4, "B@example.com")),                # email applied by 2
    ]
    source = shop_folder(spark, {"rep_users": [USER_ROW], "audit_log": log})
    whole = {r.change_id: r.outcome for r in R.replicate_changes(spark, source, tempfile.mkdtemp()).collect()}
    assert whole == {1: "already_present", 2: "applied", 3: "superseded", 4: "rejected", 5: "superseded",
                     6: "skipped", 7: "rejected"}
    folder = tempfile.mkdtemp()
    for n, start in enumerate(range(0, len(log), per_file)):
        written, path = tempfile.mkdtemp(), f"{folder}/{n:03d}.parquet"
        spark.createDataFrame(log[start:start + per_file], R.AUDIT_LOG).coalesce(1).write.parquet(f"{written}/part")
        shutil.copy(next(Path(written).glob("part/*.parquet")), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))  # files arrive in this order
    store = stream_replicate(spark, source, folder, tempfile.mkdtemp(), max_files_per_trigger=1)
    assert _outcomes(store) == whole
    assert len(R.batch_seqs(spark, store.path("acks"))) == -(-len(log) // per_file)
    assert _users(store) == [1, 2]


def test_compaction_rewrites_new_deltas_only(spark):
    log = [change(i, "users", "INSERT", user_payload(i, f"u{i}@example.com")) for i in range(1, 5)]
    source = shop_folder(spark, {"rep_users": [(9, "Ann", "Lee", "z@example.com", None, dt.datetime(2026, 1, 1), "gold")],
                                 "audit_log": log})
    store = R.catch_up(spark, source, tempfile.mkdtemp(), batch_size=1, compact_every=2)
    folded = R.read_batches(spark, store.path("folded/rep_users"), SHOP_TABLES["users"].schema)
    assert sorted((r.seq, r.user_id) for r in folded.collect()) == [(2, 1), (2, 2), (4, 3), (4, 4)]
    assert not os.path.exists(store.path("folded/rep_orders"))
    assert _users(store) == [1, 2, 3, 4, 9]


def test_a_correction_of_a_rejected_row_is_applied(spark):
    bad = change(1, "users", "INSERT", user_payload(5, "e@example.com", tier="Platinum"))
    good = change(2, "users", "INSERT", user_payload(5, "e@example.com"))
    target = tempfile.mkdtemp()
    first = R.replicate_changes(spark, shop_folder(spark, {"audit_log": [bad]}), target)
    assert [r.outcome for r in first.collect()] == ["rejected"]
    second = R.replicate_changes(spark, shop_folder(spark, {"audit_log": [bad, good]}), target)
    assert [(r.change_id, r.outcome) for r in second.collect()] == [(2, "applied")]


def test_acknowledgements_are_folded_and_late_ids_stay_pending(spark, monkeypatch):
    monkeypatch.setattr(R, "FOLD_RUNS", 3)
    src = shop_folder(spark)
    store = R.ReplicaStore(spark, src, tempfile.mkdtemp())
    for seq in range(1, 8):
        ids = [i for i in range(seq * 1000, seq * 1000 + 900) if i != 3500]
        store.acknowledge(spark.createDataFrame([(i,) for i in ids], "change_id long"), seq)
    assert R.batch_seqs(spark, store.path("folded_acks")) == [3, 6]
    ranges = store.acked_ranges()
    assert ranges.count() < 30 and len(ranges.inputFiles()) < 2 * 8 + 1
    wanted = spark.createDataFrame([(i,) for i in (999, 1000, 3499, 3500, 3501, 7899, 7900)], "change_id long")
    assert sorted(r.change_id for r in R.outside(wanted, "change_id", ranges).collect()) == [999, 3500, 7900]
    assert store.acked().count() == 7 * 900 - 1


def test_summary_counts_known_and_unknown_tables(spark):
    src = shop_folder(spark, {"audit_log": [
        change(1, "users", "INSERT", user_payload(1, "a@example.com")), change(2, "users", "INSERT", user_payload(1, "b@example.com")),
        change(3, "wishlists", "INSERT", {"wish_id": 1}), change(4, "wishlists", "DELETE", None, {"wish_id": 1}),
    ]})
    run = R.replicate_once(spark, R.ShopData(spark, src).audit_log, R.ReplicaStore(spark, src, tempfile.mkdtemp()))
    assert sorted(run.summary) == [
        ("users", "INSERT", "applied", 1), ("users", "INSERT", "superseded", 1),
        ("wishlists", "DELETE", "skipped", 1), ("wishlists", "INSERT", "rejected", 1),
    ]


def test_catch_up_matches_the_replica_once_for_all_batches(spark, monkeypatch):
    log = [change(i, "users", "INSERT", user_payload(i, f"u{i}@example.com")) for i in range(1, 6)]
    src = shop_folder(spark, {"rep_users": [USER_ROW], "audit_log": log})
    reads, table = [], R.ReplicaStore.table
    monkeypatch.setattr(R.ReplicaStore, "table", lambda *args, **options: reads.append(1) or table(*args, **options))
    counts = []
    for batch_size in (5, 2):
        reads.clear()
        store = R.catch_up(spark, src, tempfile.mkdtemp(), batch_size=batch_size)
        counts.append(len(reads))
        assert R.batch_seqs(spark, store.path("acks")) == list(range(1, -(-5 // batch_size) + 1))
        assert _users(store) == [1, 2, 3, 4, 5]
    assert counts[0] == counts[1]


def test_a_stopped_catch_up_goes_on_without_loss_or_repeat(spark, monkeypatch):
    log = [change(i, "users", "INSERT", user_payload(i, f"u{i}@example.com")) for i in range(1, 6)]
    src, target = shop_folder(spark, {"audit_log": log}), tempfile.mkdtemp()
    acknowledge = R.ReplicaStore.acknowledge

    def stops(store, changes, seq):
        if seq == 2:
            raise RuntimeError("stopped")
        acknowledge(store, changes, seq)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(R.ReplicaStore, "acknowledge", stops)
        R.catch_up(spark, src, target, batch_size=2)
    store = R.catch_up(spark, src, target, batch_size=2)
    assert _users(store) == [1, 2, 3, 4, 5]
    assert sorted(r.change_id for r in store.acked().collect()) == [1, 2, 3, 4, 5]
