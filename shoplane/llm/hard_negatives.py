"""Hard negatives for contrastive training, mined from blocks of vectors with zone maps.

Vectors are ordered by label and along a Hilbert curve, so that neighbours share
a block, and written as Parquet rows of one block each, with the least and
greatest value in every dimension. Interval arithmetic on these bounds tells how
high and how low an anchor can score inside a block; a block is read only for
anchors whose nearest positives, or whose windows of scores, it can reach.
Anchors travel to the blocks in packs, and only the best few rows of each block
come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.text import spread
from shoplane.session import run_dir

#: Rows of a block, and anchors that travel together.
BLOCK_ROWS, PACK_ROWS = 4096, 1024
#: Blocks whose zone maps are looked at together.
PAGE_BLOCKS = 4096
#: Dimensions of the curve and bits of each: 63 bits in all.
CURVE_DIMENSIONS, CURVE_BITS = 21, 3
_WORST = np.iinfo(np.int64).min
_LARGEST = (1 << 31) - 1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of every cell (a row of coordinates below ``2**bits``) along the Hilbert curve."""
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns of ever smaller cubes
        low = (1 << level) - 1
        for axis in axes:
            turned = axis >> level & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            if axis is not axes[0]:
                axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros(axes.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


def _quantised(scale: int):
    """Per usable row its whole-number vector and its place on the curve."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            lists = batch.column(2)
            offsets = lists.offsets.to_numpy()
            values = lists.values.cast(pa.float64()).to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
            offsets = offsets.astype(np.int64) - offsets[0]
            lengths = np.diff(offsets)
            whole = np.isfinite(values)
            usable = np.diff(np.concatenate(([0], np.cumsum(whole)))[offsets]) == lengths
            values = np.where(whole, values, 0.0)
            norm = np.sqrt(np.diff(np.concatenate(([0.0], np.cumsum(np.square(np.clip(values, -1e9, 1e9)))))[offsets]))
            at = offsets[:-1, None] + np.arange(CURVE_DIMENSIONS)
            there = np.arange(CURVE_DIMENSIONS) < lengths[:, None]
            spot = np.where(there, np.append(values, 0.0)[np.minimum(at, len(values))], 0.0)
            spot = spot * (np.sqrt(lengths) / np.maximum(norm, 1e-30))[:, None]  # about one unit wide in each dimension
            top = (1 << CURVE_BITS) - 1
            keys = hilbert_keys(np.clip(np.floor(2 * spot) + (top + 1) // 2, 0, top), CURVE_BITS)
            numbers = np.clip(np.floor(values * scale), -_LARGEST, _LARGEST).astype("<i4")
            cuts = pa.py_buffer((offsets * 4).astype("<i4").tobytes())
            vectors = pa.Array.from_buffers(pa.binary(), len(lengths), [None, cuts, pa.py_buffer(numbers.tobytes())])
            made = [*batch.columns[:2], batch.column(3), pa.array(keys), vectors]
            yield pa.RecordBatch.from_arrays(made, names=["vec_id", "label", "anchor", "key", "vector"]).filter(pa.array(usable))

    return work


class Block(NamedTuple):
    """Rows of whole-number vectors with their ids and labels; ``first`` numbers the first of them."""

    first: int
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


_BLOCK = "first long, n int, ids binary, labels binary, vectors binary"
_ZONE = "low binary, high binary, least_label long, most_label long"


def _unpacked(first: int, n: int, ids: bytes, labels: bytes, vectors: bytes) -> Block:
    width = "<i2" if vectors[:1] == b"2" else "<i4"
    matrix = np.frombuffer(vectors, dtype=width, offset=1).reshape(n, -1)
    return Block(first, np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8"), matrix)


def _packed(block: Block) -> tuple:
    """The columns of :data:`_BLOCK`; small numbers take two bytes each."""
    small = block.vectors.size == 0 or np.abs(block.vectors).max() < 1 << 15
    vectors = (b"2" if small else b"4") + block.vectors.astype("<i2" if small else "<i4").tobytes()
    return block.first, len(block.ids), block.ids.astype("<i8").tobytes(), block.labels.astype("<i8").tobytes(), vectors


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], names=[n for n, _ in fields]
    )


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.fromiter((len(v) // 4 for v in vectors), dtype=np.int64, count=len(vectors))
    out = np.zeros((len(vectors), max(1, int(lengths.max(initial=0)))), dtype=np.int64)
    out.ravel()[spread(np.arange(len(vectors)) * out.shape[1], lengths)] = np.frombuffer(b"".join(vectors), "<i4")
    return out


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with zone maps, and packs of the anchors among their rows, from sorted rows of one partition."""

    def blocks(rows: list[tuple], count: int) -> pa.RecordBatch:
        partition = rows[0][0]
        rows.sort(key=lambda r: r[1])
        block = Block(partition << 33 | count * BLOCK_ROWS, *(np.array([r[i] for r in rows]) for i in (1, 2)), _matrix([r[4] for r in rows]))
        low, high = block.vectors.min(axis=0), block.vectors.max(axis=0)
        zone = (low.astype("<i4").tobytes(), high.astype("<i4").tobytes(), int(block.labels.min()), int(block.labels.max()))
        chosen = np.flatnonzero([r[3] for r in rows])
        anchors = Block(0, *(part[chosen] for part in block[1:]))
        numbers = (block.first + chosen).astype("<i8").tobytes()
        return _table([(*_packed(block), *zone, numbers, *_packed(anchors)[1:])], f"{_BLOCK}, {_ZONE}, {_OWN_ANCHORS}")

    waiting: list[tuple] = []
    last, count = None, 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row != last:  # a row that is there twice counts once
                waiting.append(row)
            last = row
            if len(waiting) == BLOCK_ROWS:
                yield blocks(waiting, count)
                waiting, count = [], count + 1
    if waiting:
        yield blocks(waiting, count)


_OWN_ANCHORS = "anchor_numbers binary, anchor_n int, anchor_ids binary, anchor_labels binary, anchor_vectors binary"
_PACK = "pack long, numbers binary, a_n int, a_ids binary, a_labels binary, a_vectors binary"


def _joined(blocks: list[Block]) -> Block:
    """One block of several, as wide as the widest."""
    width = max(b.vectors.shape[1] for b in blocks)
    vectors = [np.pad(b.vectors, ((0, 0), (0, width - b.vectors.shape[1]))) for b in blocks]
    return Block(0, *(np.concatenate([b[i] for b in blocks]) for i in (1, 2)), np.concatenate(vectors))


def _make_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of neighbouring blocks in packs."""

    def pack(numbers: list[np.ndarray], anchors: list[Block]) -> pa.RecordBatch:
        whole = np.concatenate(numbers)
        return _table([(int(whole[0]), whole.tobytes(), *_packed(_joined(anchors))[1:])], _PACK)

    numbers, anchors = [], []
    for batch in batches:
        for found, *rest in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            numbers.append(np.frombuffer(found, "<i8"))
            anchors.append(_unpacked(0, *rest))
            if sum(map(len, numbers)) >= PACK_ROWS:
                yield pack(numbers, anchors)
                numbers, anchors = [], []
    if numbers:
        yield pack(numbers, anchors)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two whole-number matrices, over the dimensions that both have."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    bound = width * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with a vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def _best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``count`` best columns of every row, one rank after the other: rows that have one, and the column.

    Scores that were given are overwritten.
    """
    every = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        column = np.argmax(scores, axis=1)  # the first among equals has the smallest id
        rows = np.flatnonzero(scores[every, column] != _WORST)
        yield rows, column[rows]
        scores[every, column] = _WORST


def _choose(percent: tuple[int, int] | None, wanted: int):
    """Pairs of a pack and a block that may hold one of the wanted rows of an anchor.

    Without ``percent`` these are the best rows of the anchor's own label, else
    the best rows of other labels inside the windows below its positives' scores.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors = _unpacked(0, row["a_n"], row["a_ids"], row["a_labels"], row["a_vectors"])
                zones = row["zones"]
                low, high = (_matrix([z[side] for z in zones]) for side in ("low", "high"))
                worst, best = score_bounds(anchors.vectors, low, high)
                least, most, size = (np.array([z[name] for z in zones]) for name in ("least_label", "most_label", "n"))
                own = anchors.labels[:, None]
                pure = (least == own) & (most == own)
                if percent is None:
                    # Blocks of this label only surely hold so many rows as good as their least score.
                    needed = (least <= own) & (own <= most) & (best >= _surely(worst, pure, size, wanted + 1)[:, None])
                else:
                    needed = np.zeros(best.shape, dtype=bool)
                    goals = np.frombuffer(row["goals"], "<i8").reshape(len(own), -1)
                    other = (most < own) | (own < least)
                    for goal in goals.T:
                        there = goal[:, None] != _WORST
                        floor, roof = percent[0] * goal[:, None], percent[1] * goal[:, None]
                        inside = other & (100 * worst >= floor) & (100 * best <= roof)
                        enough = _surely(worst, inside, size, wanted)[:, None]
                        needed |= there & ~pure & (100 * best >= floor) & (100 * worst <= roof) & (best >= enough)
                firsts = np.array([z["first"] for z in zones])[needed.any(axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(firsts), row["pack"])), pa.array(firsts)], names=["pack", "first"]
                )

    return work


def _surely(worst: np.ndarray, counted: np.ndarray, size: np.ndarray, wanted: int) -> np.ndarray:
    """For every anchor a score that ``wanted`` rows of the blocks ``counted`` surely reach."""
    scores = np.where(counted, worst, _WORST)
    order = np.argsort(-scores.astype(np.float64), axis=1, kind="stable")
    rows = np.cumsum(np.take_along_axis(np.where(counted, size, 0), order, axis=1), axis=1)
    at = np.minimum((rows < wanted).sum(axis=1), scores.shape[1] - 1)
    found = np.take_along_axis(scores, np.take_along_axis(order, at[:, None], axis=1), axis=1)[:, 0]
    return np.where(rows[:, -1] >= wanted, found, _WORST)


_FOUND = "anchor long, anchor_id long, goal int, goal_score long, row long, vec_id long, score long"


def _search(percent: tuple[int, int] | None, wanted: int):
    """The best rows that a block has for every anchor of a pack (and each of its windows)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                (row,) = batch.slice(n, 1).to_pylist()
                block = _unpacked(*(row[name] for name in ("first", "n", "ids", "labels", "vectors")))
                anchors = _unpacked(0, row["a_n"], row["a_ids"], row["a_labels"], row["a_vectors"])
                numbers = np.frombuffer(row["numbers"], "<i8")
                scores = products(anchors.vectors, block.vectors)
                same = anchors.labels[:, None] == block.labels
                goals = np.frombuffer(row["goals"], "<i8").reshape(len(numbers), -1) if percent else np.zeros((len(numbers), 1), np.int64)
                for g, goal in enumerate(goals.T):
                    if percent is None:
                        allowed = same & (numbers[:, None] != block.first + np.arange(len(block.ids)))
                    else:
                        most, least = percent[1] * goal // 100, -(-percent[0] * goal // 100)
                        allowed = ~same & (scores <= most[:, None]) & (scores >= least[:, None]) & (goal[:, None] != _WORST)
                    for rows, column in _best(np.where(allowed, scores, _WORST), wanted):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x) for x in (
                                numbers[rows], anchors.ids[rows], np.full(len(rows), g, np.int32), goal[rows],
                                block.first + column, block.ids[column], scores[rows, column],
                            )],
                            names=[part.split()[0] for part in _FOUND.split(", ")],
                        )

    return work


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, *, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels in a window below the positive's score.

    ``anchor`` flags the rows to search for. A component x counts as
    ``floor(scale * x)``, and a score is the inner product of two rows, over the
    dimensions that both have. An anchor's positives are the ``positives`` best
    other rows of its label; a negative scores from ``percent[0]`` to
    ``percent[1]`` percent of the positive. Higher scores come first, ties by
    smaller id. One row per negative: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part; rows that are repeated in full count once, rows that
    only share an id are rows of their own. Components are held in 32 bits.
    Anchors without a positive or negative give no row, nor does an empty table.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "hard_negatives")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where("vec_id is not null and label is not null")
    ordered = rows.mapInArrow(
        _quantised(scale), "vec_id long, label long, anchor boolean, key long, vector binary"
    ).repartitionByRange("label", "key", "vec_id").sortWithinPartitions("label", "key", "vec_id", "vector")
    ordered.select(F.spark_partition_id().cast("long"), "vec_id", "label", "anchor", "vector").mapInArrow(
        _cut_blocks, f"{_BLOCK}, {_ZONE}, {_OWN_ANCHORS}"
    ).write.parquet(f"{folder}/blocks")
    stored = spark.read.parquet(f"{folder}/blocks")
    blocks = stored.select(*(part.split()[0] for part in _BLOCK.split(", ")))
    count = stored.count()
    stored.where("anchor_n > 0").select(*(part.split()[0] for part in _OWN_ANCHORS.split(", "))).coalesce(
        count // 64 + 1
    ).mapInArrow(_make_packs, _PACK).write.parquet(f"{folder}/packs")
    packs = spark.read.parquet(f"{folder}/packs")

    # Zone maps lie in pages; every pack is held against every page.
    pages = count // PAGE_BLOCKS + 1
    zone = F.struct("first", "n", *(part.split()[0] for part in _ZONE.split(", ")))
    zones = stored.groupBy(F.pmod(F.xxhash64("first"), F.lit(pages)).alias("page")).agg(F.collect_list(zone).alias("zones"))

    def search(packs: DataFrame, window: tuple[int, int] | None, wanted: int) -> DataFrame:
        facing = packs.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))))
        pairs = facing.join(zones, "page").mapInArrow(_choose(window, wanted), "pack long, first long")
        found = pairs.join(packs, "pack").join(blocks, "first").mapInArrow(_search(window, wanted), _FOUND)
        order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "vec_id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    search(packs, None, positives).select(
        "anchor", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).write.parquet(f"{folder}/positives")
    best = spark.read.parquet(f"{folder}/positives")
    scores = best.groupBy("anchor").agg(F.collect_list(F.struct("rank", "positive_score")).alias("scores"))
    members = packs.select("pack", "numbers").mapInArrow(_numbers, "pack long, place int, anchor long")
    goals = members.join(scores, "anchor", "left").groupBy("pack").agg(
        F.array_sort(F.collect_list(F.struct("place", "scores"))).alias("placed")
    ).mapInArrow(_goals(positives), "pack long, goals binary")
    goals.write.parquet(f"{folder}/goals")
    windows = packs.join(spark.read.parquet(f"{folder}/goals"), "pack")
    found = search(windows, percent, negatives).withColumnRenamed("rank", "place").withColumn("rank", F.col("goal") + 1)
    return found.join(best, ["anchor", "rank"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack, numbers in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            own = np.frombuffer(numbers, "<i8")
            columns = np.full(len(own), pack), np.arange(len(own), dtype=np.int32), own
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pack", "place", "anchor"])


def _goals(positives: int):
    """The scores of every anchor's positives, as a matrix in the order of its pack."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pack, placed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                goals = np.full((len(placed), positives), _WORST)
                for at, member in enumerate(placed):
                    for score in member["scores"] or ():
                        goals[at, score["rank"] - 1] = score["positive_score"]
                rows.append((pack, goals.astype("<i8").tobytes()))
            yield _table(rows, "pack long, goals binary")

    return work
