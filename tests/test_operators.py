from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions import json as J
from shoplane.operators import keyed_state
from shoplane.operators.hierarchy import resolve_tree
from shoplane.operators.intervals import merged_ranges, numbers, outside, ranges_of
from shoplane.operators.keys import assign_consecutive_ids, every_nth, first_per_key, smallest
from shoplane.operators.rules import Rule, RuleViolation, check, fail_fast, split
from shoplane.sources.sinks import batch_seqs


def test_first_per_key_with_a_hot_key(spark):
    # One key holds most rows; the first by (t, id) must win, other columns carried along.
    rows = [("hot", i % 7, i, f"v{i}") for i in range(2000)] + [("cold", 5, 1, "c1"), ("cold", 5, 0, "c0")]
    df = spark.createDataFrame(rows, "k string, t int, id int, v string").repartition(8)
    got = {r.k: (r.t, r.id, r.v) for r in first_per_key(df, ["k"], ["t", "id"]).collect()}
    assert got == {"hot": (0, 0, "v0"), "cold": (5, 0, "c0")}
    last = {r.k: r.v for r in first_per_key(df, ["k"], ["t", "id"], last=True).collect()}
    assert last == {"hot": "v1994", "cold": "c1"}  # t = 6 is largest; 1994 is the last id with t = 6


def test_smallest_matches_a_sort(spark):
    ids = [i * 3 + (i % 5) for i in range(5000)]
    df = spark.createDataFrame([(i,) for i in ids], "change_id long").repartition(8)
    for limit in (1, 17, 2500, 4999, 5000, 10_000):
        got = sorted(r.change_id for r in smallest(df, "change_id", limit, buckets=97).collect())
        assert got == sorted(ids)[:limit]
    empty = spark.createDataFrame([], "change_id long")
    assert smallest(empty, "change_id", 3).count() == 0


def test_consecutive_ids_follow_the_order_across_partitions(spark):
    rows = [(i // 100, (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(16)
    expected = {t[2]: 42 + n for n, t in enumerate(sorted(rows))}
    numbered = assign_consecutive_ids(df, ["a", "b", "c"], 41, "id").collect()
    assert {r.c: r.id for r in numbered} == expected
    assert assign_consecutive_ids(df.limit(0), ["a", "b", "c"], 41, "id").count() == 0


def test_rules_pass_on_null_and_split(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "k int, v int")
    checked = check(df, [Rule("negative", F.col("v") < 0), Rule("required", F.col("v").isNull())])
    accepted, rejected = split(checked)
    assert sorted(r.k for r in accepted.collect()) == [1]
    assert {r.k: r.failed_rules for r in rejected.collect()} == {2: ["required"], 3: ["negative"]}
    try:
        fail_fast(checked)
    except RuleViolation:
        pass
    else:
        raise AssertionError("fail-fast did not stop")


def test_inferred_table_and_defaults(spark):
    from shoplane.functions.columns import with_defaults
    from shoplane.functions.json import inferred_schema, inferred_table

    df = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": 2, "c": 1.5}',)], "j string")
    assert inferred_schema(df, "j") == "OBJECT<a: BIGINT, b: STRING, c: DECIMAL(2,1)>"
    rows = sorted(tuple(r) for r in inferred_table(df, "j").collect())
    assert [r[:2] for r in rows] == [(1, "x"), (2, None)]
    filled = with_defaults(spark.createDataFrame([(1, None)], "k int, stock int"),
                           {"stock": 0, "is_processed": False, "created_at": "now"}, as_of="2026-07-01T00:00:00")
    r = filled.first()
    assert r.stock is None and r.is_processed is False and str(r.created_at) == "2026-07-01 00:00:00"


def test_snapshot_changes_carry_both_images(spark):
    import datetime as dt
    from decimal import Decimal
    from shoplane.plans.catalog import capture_snapshot_changes
    from shoplane.schemas import SHOP_TABLES

    schema = SHOP_TABLES["orders"].schema
    t = dt.datetime(2026, 1, 1)
    old = spark.createDataFrame([(1, 1, t, Decimal("1.00"), "pending", None), (2, 1, t, Decimal("2.00"), "pending", None),
                                 (3, 1, t, Decimal("3.00"), "pending", None)], schema)
    new = spark.createDataFrame([(1, 1, t, Decimal("1.00"), "pending", None), (2, 1, t, Decimal("2.00"), "shipped", None),
                                 (4, 1, t, Decimal("4.00"), "pending", None)], schema)
    got = {r.row_key: (r.operation, r.old_data is not None, r.new_data is not None)
           for r in capture_snapshot_changes(old, new, "orders").collect()}
    assert got == {2: ("UPDATE", True, True), 3: ("DELETE", True, False), 4: ("INSERT", False, True)}


def test_only_whole_json_values_are_parsed(spark):
    """Texts are made up, some damaged on purpose."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    good = {'{"a":1}': "1", ' {"a":1}\n': "1", '{"a":1,"a":2}': "2", '{"a":[1,{"b":"x"}]}': '[1,{"b":"x"}]'}
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1},"end"] junk', "{oops", "", '{"a":', None]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").withColumn("v", J.parse(F.col("t")))
    found = {r.t: r.a for r in df.select("t", F.when(J.is_object(F.col("v")), F.to_json(J.field(F.col("v"), "a"))).alias("a")).collect()}
    assert found == good | dict.fromkeys(bad)


def test_trees_of_any_depth(spark):
    """A chain of 5,000 nodes, a cycle with a node below it, and a node whose parent is missing."""
    rows = [(i, i - 1 if i else None) for i in range(5000)] + [(6001, 6002), (6002, 6003), (6003, 6001), (6004, 6001), (7000, 9999)]
    tree = resolve_tree(spark, spark.createDataFrame(rows, "id long, parent long"), "id", "parent")
    found = {r.id: (r.root_id, r.depth, r.ends) for r in tree.selectExpr("id", "root_id", "depth", "array(path[0], path[depth - 1]) AS ends").collect()}
    assert all(found[i] == (0, i + 1, [0, i]) for i in range(5000))
    assert all(found[i][:2] == (None, None) for i in range(6001, 6005)) and found[7000] == (7000, 1, [7000, 7000])


def test_ranges_hold_a_set_of_numbers(spark):
    draw = random.Random(1)
    ids = [draw.randrange(-3000, 6000) for _ in range(5000)]
    table = spark.createDataFrame([(i,) for i in ids], "id long")
    parts = [ranges_of(table.where(f"pmod(id, 3) = {n}"), "id") for n in range(3)]
    ranges = merged_ranges(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert sorted(r.id for r in numbers(ranges, "id").collect()) == sorted(set(ids))
    runs = sum(i - 1 not in set(ids) or i % 1024 == 0 for i in set(ids))
    assert ranges.count() == runs
    left = outside(spark.range(-3100, 6100), "id", ranges)
    assert sorted(r.id for r in left.collect()) == sorted(set(range(-3100, 6100)) - set(ids))


def test_keyed_state_writes_touched_rows_and_folds(spark, monkeypatch):
    monkeypatch.setattr(keyed_state, "FOLD_BATCHES", 2)
    folder, schema = tempfile.mkdtemp(), T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])

    def write(rows, seq):
        keyed_state.write_touched(spark.createDataFrame(rows, schema), folder, schema, "k", seq)

    def read(**options):
        return {tuple(r) for r in keyed_state.current_rows(spark, folder, schema, "k", **options).collect()}

    assert read() == set()
    keyed_state.write_whole(spark.createDataFrame([(1, 10), (2, 20)], schema), folder, 0)
    write([(2, 21), (3, 30)], 1)
    assert read() == {(1, 10), (2, 21), (3, 30)} and batch_seqs(spark, f"{folder}/whole") == [0]
    write([(1, 11)], 2)
    assert batch_seqs(spark, f"{folder}/whole") == [0, 2]
    write([(3, 31)], 3)
    assert read() == {(1, 11), (2, 21), (3, 31)} and read(before=2) == {(1, 10), (2, 21), (3, 30)}
    write([(1, 12)], 2)  # a repeated batch replaces its rows, folded ones too
    assert read(among=spark.createDataFrame([(1, 0), (9, 0)], schema)) == {(1, 12)}


def test_every_nth_value_starts_a_run_of_n_rows(spark):
    ids = [i * 3 + (i % 5) for i in range(1000)]
    df = spark.createDataFrame([(i,) for i in ids], "change_id long").repartition(8)
    for n in (1, 7, 999, 1000, 5000):
        assert every_nth(df, "change_id", n) == sorted(ids)[::n]
    assert every_nth(df.limit(0), "change_id", 3) == []
