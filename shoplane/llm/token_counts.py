"""Token counts of documents under a byte-pair vocabulary, without making the ids.

A piece's symbols form a linked list and its adjacent pairs a heap by merge
rank. Popping the lowest rank merges a pair; each merge removes one symbol, so
the count is the number of bytes less the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplane.llm.bpe import PieceTable, Vocabulary, load_vocabulary, text_runs


def count_tokens(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Tokens left after merging ``symbols``: the lowest rank first, the leftmost pair among equals."""
    size = count = len(symbols)
    if size < 2:
        return size
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = [
        (*merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in merges
    ]
    heapify(heap)
    while heap:
        _, merged, i, pair = heappop(heap)
        j = after[i]
        if j >= size or (symbols[i], symbols[j]) != pair:
            continue  # one of the two went into another merge
        symbols[i], symbols[j] = merged, -1
        count -= 1
        k = after[i] = after[j]
        if k < size:
            before[k] = i
            pair = (merged, symbols[k])
            if pair in merges:
                heappush(heap, (*merges[pair], i, pair))
        h = before[i]
        if h >= 0:
            pair = (symbols[h], merged)
            if pair in merges:
                heappush(heap, (*merges[pair], h, pair))
    return count


def counter(vocabulary: Vocabulary) -> PieceTable:
    return PieceTable(
        vocabulary, lambda pieces: [count_tokens(vocabulary.symbols(p), vocabulary.merges) for p in pieces]
    )


def token_counts(
    docs: DataFrame, tokenizer_path: str, *, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    No begin or end token is counted; a special string inside a text is one
    token. A null text has no bytes and no tokens. Ids may be null or repeat:
    every row gives one row. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counter(load_vocabulary(shared.value))
        for batch in batches:
            tokens = [table.counts(run) for run in text_runs(x.as_py() for x in batch.column(1))]
            tokens = pa.array([n for run in tokens for n in run.tolist()], pa.int64())
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            over = pc.greater(tokens, limit)
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens, over], names=names)

    names = [id_col, "n_bytes", "n_tokens", "over_limit"]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )
