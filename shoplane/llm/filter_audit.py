"""How five corpus filters interact: what each removes in every order that they may be applied in.

Every text is read once and reduced to the set of filters that it fails; rows
are then counted by that set. A filter removes a document in every order where
it comes before the others that the document fails. In lexicographic order the
permutations with one beginning are neighbours, so these orders form a few
intervals of permutation ranks (numbered by their Lehmer codes): counts are
added where an interval begins and taken off where it ends, and prefix sums over
the ranks give the totals of all orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.text import Texts, mix, owners, slices, span_hashes, word_spans

#: Short, monotonous, shouting, symbols, copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
#: In percent: distinct words of all words at least, and capitals of all characters at most.
LEAST_DISTINCT, MOST_CAPITALS = 50, 3

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#$%&*|")] = True


def failures(texts: Texts) -> np.ndarray:
    """For every text the filters that it fails by itself: 1 for the first, 2 for the second, 4, 8."""
    data, offsets = texts.data, texts.offsets
    starts, stops, bounds = word_spans(texts)
    text = owners(bounds)
    keys = mix(span_hashes(data, starts, stops) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    distinct = np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=len(offsets) - 1)
    words = np.diff(bounds)

    def sums(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])

    capitals, points = sums((data >= 65) & (data <= 90)), sums((data & 0xC0) != 0x80)
    found = (
        words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words, 100 * capitals > MOST_CAPITALS * points,
        sums(_SYMBOL[data]) > 0,
    )
    return sum(flags.astype(np.int32) << n for n, flags in enumerate(found))


def failing_sets(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """Documents counted by ``part``, the filters they fail (``fails``, a bit each), ``good`` and ``toxic``.

    The last filter fails texts that a smaller id has too. Texts meet as digests,
    and copies are counted inside every task before they do, so a text with many
    copies burdens no task.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                own = slice(texts.first, texts.last)
                raw, bounds = memoryview(texts.data), texts.offsets.tolist()
                digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(bounds, bounds[1:], strict=False)]
                ids, parts = (batch.column(i).slice(own.start, own.stop - own.start) for i in (0, 2))
                yield pa.RecordBatch.from_arrays(
                    [ids, parts, pa.array(digests, pa.binary()), pa.array(failures(texts), pa.int32())],
                    names=["doc_id", "part", "digest", "fails"],
                )

    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col), part.alias("part"))
    facts = rows.mapInArrow(work, "doc_id long, part string, digest binary, fails int")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    kinds = ["part", "fails", "good", "toxic"]
    marked = facts.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])

    # The rows of each text's smallest id are no copies, however often that id is there.
    rows = marked.groupBy("digest", "doc_id", *kinds).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("doc_id").isNotNull()
    texts = rows.groupBy("digest", *kinds).agg(
        F.sum("n").alias("n"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("with_id"),
        F.min(F.when(known, F.struct("doc_id", "n"))).alias("first"),
    )
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    firsts = F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    copies = texts.select(*kinds, "n", (F.col("with_id") - firsts).alias("copies"))
    last = 1 << len(FILTERS) - 1
    both = F.array(
        F.struct("fails", (F.col("n") - F.col("copies")).alias("n")),
        F.struct((F.col("fails") + last).alias("fails"), F.col("copies").alias("n")),
    )
    counted = copies.select("part", "good", "toxic", F.inline(both))
    return counted.groupBy(*kinds).agg(F.sum("n").alias("n"))


@cache
def _beginnings(size: int) -> np.ndarray:
    """Per beginning of a permutation: its last place and filter, the set before, and its first rank and the one behind."""
    rows = []
    for length in range(1, size + 1):
        width = factorial(size - length)
        for begin in permutations(range(size), length):
            code = [sum(x < item for x in set(range(size)) - set(begin[:n])) for n, item in enumerate(begin)]
            rank = sum(digit * factorial(size - 1 - n) for n, digit in enumerate(code))
            rows.append((length - 1, begin[-1], sum(1 << x for x in begin[:-1]), rank, rank + width))
    return np.array(rows).T


def all_orders(fails: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``[weight, rank, step]``: what the filter at each step of each order removes.

    ``fails`` holds sets of filters, ``weights`` a row of numbers for each.
    """
    step, item, earlier, start, stop = _beginnings(size)
    change = np.zeros((factorial(size) + 1, size, weights.shape[1]), dtype=np.int64)
    for failed, numbers in zip(fails.tolist(), weights, strict=True):
        here = np.flatnonzero((failed >> item & 1 == 1) & (earlier & failed == 0))
        np.add.at(change, (start[here], step[here]), numbers)
        np.add.at(change, (stop[here], step[here]), -numbers)
    return np.cumsum(change, axis=0)[:-1].transpose(2, 0, 1)


def _audit(table: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its counts by failing set."""
    size = len(FILTERS)
    fails, n, good, toxic = (table.column(c).to_numpy() for c in ("fails", "n", "good", "toxic"))
    removed, good_lost, toxic_lost = all_orders(fails, np.column_stack((n, n * good, n * toxic)), size)
    orders = np.array(list(permutations(range(size))))
    failing = np.array([n[fails >> f & 1 == 1].sum() for f in range(size)])
    alone = np.array([n[fails == 1 << f].sum() for f in range(size)])
    shapley = np.array([removed[orders == f].sum() for f in range(size)])
    columns = {
        "kept": n.sum() - np.cumsum(removed, axis=1), "removed": removed, "redundant": failing[orders] - removed,
        "unique_fails": alone[orders], "good_lost": good_lost, "toxic_lost": toxic_lost, "shapley": shapley[orders],
    }
    names = ["".join(FILTERS[f] for f in order) for order in orders for _ in order]
    return pa.table({
        "part": pa.array([table.column("part")[0].as_py()] * len(names)), "filter_order": pa.array(names),
        "step": pa.array(np.tile(np.arange(1, size + 1), len(orders)), pa.int32()),
        **{name: pa.array(values.ravel().astype(np.int64)) for name, values in columns.items()},
    })


def audit_filters(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """What every filter removes at every step of every order, for each value of ``part_col``.

    A document fails A with under 200 words, B if under half of its words are
    distinct, C if over 3 % of its characters are A-Z, D with any of ``#$%&*|``
    and E if a smaller id has the same text. One row per ``part``,
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed``
    there, ``redundant`` (failing, but removed earlier), ``unique_fails``
    (failing this filter only), ``good_lost`` and ``toxic_lost`` (removed there,
    labelled so) and ``shapley`` (removed by the filter over all orders).

    Null texts count as empty, null parts as the empty string. A row without an
    id is nobody's copy, and none is its copy; rows repeated under one id aren't
    copies of each other. Where labels of one id differ, any 1 counts. Very long
    texts are read whole; an empty table gives an empty table.
    """
    counts = failing_sets(docs, labels, id_col=id_col, text_col=text_col, part_col=part_col)
    return counts.groupBy("part").applyInArrow(
        _audit,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )
