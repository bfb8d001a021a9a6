"""Packed token-id matrices for training, with segment lengths and position resets.

Every task packs its own documents, so no text or id is shuffled. Pieces go,
longest first, into the sequence with the least sufficient room, found by a
segment tree over room sizes. Overlong documents are split without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.token_ids import load_token_ids

#: Tokens packed at once in a task.
BLOCK_TOKENS = 4 << 20


class RoomTree:
    """Bins by free room; a segment tree over room sizes finds the smallest that suffices."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: dict[int, list[int]] = {}

    def _add(self, room: int, change: int) -> None:
        node = self.size + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, number: int) -> None:
        self.bins.setdefault(room, []).append(number)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return ``(room, bin)`` with the smallest room of at least ``least``."""
        node = self.size + least
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1  # up to the first node with a bin to its right
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers by bin."""
    tree, bins = RoomTree(capacity), []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[item])
        if found is None:
            found = capacity, len(bins)
            bins.append([])
        room, number = found
        bins[number].append(item)
        if room > lengths[item]:
            tree.put(room - lengths[item], number)
    return bins


def packed_sequences(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_token: str = "<|endoftext|>",
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Rows of packed id matrices, one row per sequence.

    - ``sequence_id`` (long, unique), ``n_tokens``
    - ``input_ids``: ``capacity`` little-endian unsigned 32-bit ids; ``end_token`` closes
      every document and fills the rest
    - ``position_ids``: as many little-endian unsigned 16-bit positions, from 0 in each segment
      (and in the filling)
    - ``cu_seqlens``: where segments begin and end, from 0 to ``n_tokens``
    - ``doc_ids``, ``starts``: the document of each segment and its first token there

    A document longer than ``capacity`` is split at multiples of ``capacity``;
    its segments joined by ``starts`` give all its ids again. Null and empty
    texts are one ``end_token``. Repeated rows and null ids are packed as they
    come; an empty table gives an empty table.
    """
    if capacity > 1 << 16:
        raise ValueError("positions are stored in 16 bits")
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(owners: list, texts: list[np.ndarray], end: int) -> pa.RecordBatch:
        parts = [(n, s) for n, ids in enumerate(texts) for s in range(0, len(ids), capacity)]
        lengths = [min(capacity, len(texts[n]) - s) for n, s in parts]
        out: dict[str, list] = {name: [] for name in names}
        for items in best_fit_decreasing(lengths, capacity):
            sizes = [lengths[i] for i in items]
            filled = sum(sizes)
            rest = capacity - filled
            ids = [texts[parts[i][0]][parts[i][1] : parts[i][1] + lengths[i]] for i in items]
            out["n_tokens"].append(filled)
            out["input_ids"].append(np.concatenate([*ids, np.full(rest, end, dtype="<u4")]).astype("<u4").tobytes())
            out["position_ids"].append(np.concatenate([np.arange(x, dtype="<u2") for x in (*sizes, rest)]).tobytes())
            out["cu_seqlens"].append(np.cumsum([0, *sizes]).tolist())
            out["doc_ids"].append([owners[parts[i][0]] for i in items])
            out["starts"].append([parts[i][1] for i in items])
        return pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(names, types, strict=True)], names=names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_token_ids(shared.value)
        end = encode.special[end_token]
        owners, texts, size = [], [], 0
        for batch in batches:
            for owner, text in zip(batch.column(0), batch.column(1), strict=True):
                owners.append(owner.as_py())
                texts.append(np.append(encode(text.as_py()), np.uint32(end)))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield rows(owners, texts, end)
                    owners, texts, size = [], [], 0
        if texts:
            yield rows(owners, texts, end)

    names = ["n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts"]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    made = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        work,
        "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, starts array<long>",
    )
    return made.select(F.monotonically_increasing_id().alias("sequence_id"), *names)


def write_packed(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, each file a run of matrix rows."""
    sequences.write.parquet(path)
