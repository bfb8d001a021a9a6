"""Packing documents into training sequences by swap-based local search.

Documents are tokenized where they lie; only piece lengths travel. Pieces are
dealt into groups of bounded size. In a group, a quick placement is followed by
a local search over the sequences with room left: documents move, or change
places one for one or two for one, whenever that raises the sum of squared
fills, which drains the emptiest sequences until they vanish. What stays loose
is packed again across groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.token_ids import load_token_ids
from shoplane.session import run_dir

#: Pieces packed together in one task, about.
GROUP_PIECES = 16_384
#: Bins that one step of the local search looks at.
SEARCH_WIDTH = 64
#: A sequence is packed again across groups while more than this share of it is free.
LOOSE_SHARE = 0.05


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, but for the first, which takes the remainder."""
    if total <= capacity:
        return [(0, total)]
    first = total % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, total, capacity)]


def place_quickly(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers by bin: the longest first, each into the fullest bin with room.

    A bit for each free amount that some bin has makes that bin one shift away.
    """
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Drain bins by moves and exchanges that raise the sum of squared fills, until none is left.

    Each step takes the emptiest bin and looks, in the next emptiest, for room for
    one of its items, for an item to exchange for a longer one of its own, or
    for one to exchange for two of its own. Every step raises the sum, which is
    bounded, so the search ends.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    done = [b for b, f in zip(bins, fill, strict=True) if f == capacity]
    open_bins = sorted((f, n) for n, f in enumerate(fill) if f < capacity)
    least = -(-sum(fill) // capacity)
    while open_bins and len(done) + len(open_bins) > least:
        _, source = open_bins.pop(0)
        own = bins[source]
        stuck = False
        while own and not stuck:
            stuck = True
            for at in range(min(SEARCH_WIDTH, len(open_bins))):
                level, target = open_bins[at]
                step = _exchange(own, bins[target], lengths, capacity - level)
                if step is None:
                    continue
                out, back = step
                for i in out:
                    own.remove(i)
                    bins[target].append(i)
                for i in back:
                    bins[target].remove(i)
                    own.append(i)
                gain = sum(lengths[i] for i in out) - sum(lengths[i] for i in back)
                fill[source] -= gain
                fill[target] += gain
                open_bins.pop(at)
                if fill[target] == capacity:
                    done.append(bins[target])
                else:
                    open_bins.insert(bisect_right(open_bins, (fill[target], target)), (fill[target], target))
                stuck = False
                break
        if own:
            done.append(own)
    return done + [bins[n] for _, n in open_bins]


def _exchange(own: list[int], other: list[int], lengths: list[int], room: int) -> tuple[list[int], list[int]] | None:
    """The move or exchange that fills ``room`` most: items that leave ``own`` and items that come back."""
    best, gain = None, 0
    for i in own:
        if gain < lengths[i] <= room:
            best, gain = ([i], []), lengths[i]
    if gain == room:
        return best
    there = sorted(other, key=lengths.__getitem__)
    sizes = [lengths[j] for j in there]
    mine = sorted(own, key=lengths.__getitem__)[-32:]  # the longest leave most room behind
    leaving = [[i] for i in mine] + [[i, j] for n, i in enumerate(mine) for j in mine[n + 1 :]]
    for out in leaving:
        total = sum(lengths[i] for i in out)
        k = bisect_left(sizes, total - room)  # the shortest that makes enough room
        if k < len(sizes) and total - sizes[k] > gain:
            best, gain = (out, [there[k]]), total - sizes[k]
            if gain == room:
                break
    return best


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers by sequence, in as few sequences as the search finds."""
    return improve(place_quickly(lengths, capacity), lengths, capacity)


def document_pieces(
    docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of every document: id, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``nth``.

    ``nth`` numbers the pieces that one task makes.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_token_ids(shared.value)
        nth = 0
        for batch in batches:
            rows, made = [], []
            for n, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append(n)
                    made.append((k, start, length, zlib.crc32(ids[start : start + length]), nth))
                    nth += 1
            values = np.array(made, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(values[0].astype(np.int32)),
                 *map(pa.array, values[1:])],
                names=[id_col, "piece", "start", "length", "ids_crc32", "nth"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        work, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, nth long"
    )


def pack_groups(pieces: DataFrame, capacity: int, first: int) -> DataFrame:
    """Pack the pieces of each ``group``; adds ``sequence_id`` (from ``first + group * 2**24``), ``offset`` and ``filled``."""

    def work(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        group = table.column("group")[0].as_py()
        sequence, offset, filled = (np.zeros(len(lengths), dtype=np.int64) for _ in range(3))
        for n, items in enumerate(pack(lengths, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = first + (group << 24) + n, at
                at += lengths[i]
            filled[items] = at
        for name, values in (("sequence_id", sequence), ("offset", offset), ("filled", filled)):
            table = table.append_column(name, pa.array(values))
        return table

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.groupBy("group").applyInArrow(work, f"{schema}, sequence_id long, offset long, filled long")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; only longer ones are cut. One
    row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Null and empty texts are one token long.
    Repeated rows are packed as often as they come; an empty table gives an
    empty table. The pieces are written to the shared folder before they are
    grouped, so a lost executor can't change which group a piece is in.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    document_pieces(
        docs, tokenizer_path, capacity=capacity, end_id=end_id, id_col=id_col, text_col=text_col
    ).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = F.xxhash64("nth", "ids_crc32", "length")
    pack_groups(pieces.withColumn("group", F.pmod(dealt, F.lit(groups))), capacity, 0).write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")

    loose = F.col("filled") < capacity * (1 - LOOSE_SHARE)
    columns = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    # The loose sequences of 64 groups meet in one: a few sequences of each.
    again = packed.where(loose).withColumn("group", F.floor(F.col("group") / 64)).drop("sequence_id", "offset", "filled")
    return packed.where(~loose).select(columns).unionByName(pack_groups(again, capacity, 1 << 62).select(columns))
