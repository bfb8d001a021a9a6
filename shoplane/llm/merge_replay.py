"""Byte-level BPE encoding and decoding by replaying the merges of a rank file over a corpus' words.

A task gathers the distinct words of many texts in one table. An inverted index
leads from each merge rank to the word positions where it applies; ranks are
replayed in ascending order over the whole table, and only the neighbours of a
merged pair are looked at again. Texts then take the ids of their words.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplane.llm.bpe import PieceTable, text_runs

#: Characters of the texts whose words are replayed together.
CORPUS_CHARS = 4 << 20
_NONE = -1


class Ranks(NamedTuple):
    """A rank file: each token's bytes and its rank, which is its id too."""

    ranks: dict[bytes, int]
    tokens: dict[int, bytes]
    single: np.ndarray  # the rank of every byte
    double: np.ndarray  # and of every two bytes, if they merge
    special: dict[str, int] = {}
    words_only: bool = False


@lru_cache(maxsize=4)
def load_ranks(text: str) -> Ranks:
    """Read a rank file given as text: lines of a token in base 64 and its rank."""
    pairs = (line.split() for line in text.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    single = np.array([ranks[bytes([b])] for b in range(256)])
    double = np.full((256, 256), _NONE)
    for token, rank in ranks.items():
        if len(token) == 2:
            double[token[0], token[1]] = rank
    return Ranks(ranks, {rank: token for token, rank in ranks.items()}, single, double)


def replay(words: list[bytes], vocabulary: Ranks) -> list[tuple[int, ...]]:
    """The ids of every word: the lowest rank first, the leftmost pair among equals.

    Two tokens merge where their joined bytes have a rank. Should a merge bring up
    a lower rank than its own, that one is next in its word.
    """
    ranks, tokens = vocabulary.ranks, vocabulary.tokens
    found: list[tuple[int, ...]] = [(ranks[word],) if word in ranks else () for word in words]
    places = [n for n, word in enumerate(words) if not found[n] and word]  # the words that are no token themselves
    lengths = np.fromiter((len(words[n]) + 1 for n in places), dtype=np.int64, count=len(places))
    ends = np.cumsum(lengths)
    size = int(lengths.sum())
    data = np.frombuffer(b"\0".join([words[n] for n in places] + [b""]), dtype=np.uint8)
    # No pair reaches over the place behind a word.
    first, edge = vocabulary.single[data], np.zeros(size, dtype=bool)
    edge[ends - 1] = True
    first[edge] = _NONE
    initial = np.full(size, _NONE, dtype=np.int64)
    initial[:-1] = np.where(edge[:-1] | edge[1:], _NONE, vocabulary.double[data[:-1], data[1:]])
    order = np.argsort(initial, kind="stable")
    order = order[np.searchsorted(initial[order], 0) :]
    starts = np.flatnonzero(np.diff(initial[order], prepend=_NONE))
    index = {
        int(initial[group[0]]): group.tolist() for group in np.split(order, starts[1:]) if len(group)
    }
    symbols, due = first.tolist(), initial.tolist()
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    known: dict[tuple[int, int], int] = {}
    sooner: list[tuple[int, int]] = []
    active = list(index)
    heapify(active)
    while active:
        current = heappop(active)
        line = sorted(index.pop(current))
        for at, i in enumerate(line, 1):
            if due[i] != current:
                continue  # went into another merge
            rank = current
            while True:
                gone = after[i]
                symbols[i], symbols[gone], due[gone] = rank, _NONE, _NONE
                follower = after[i] = after[gone]
                before[follower] = i
                for left, pair in ((before[i], (symbols[before[i]], rank)), (i, (rank, symbols[follower]))):
                    new = known.get(pair)
                    if new is None:
                        new = _NONE
                        if _NONE not in pair:
                            new = ranks.get(tokens[pair[0]] + tokens[pair[1]], _NONE)
                        known[pair] = new
                    due[left] = new
                    if new == _NONE:
                        continue
                    if new < current:
                        heappush(sooner, (new, left))
                    elif new == current:
                        insort(line, left, at)
                    else:
                        if new not in index:
                            heappush(active, new)
                            index[new] = []
                        index[new].append(left)
                while sooner and due[sooner[0][1]] != sooner[0][0]:
                    heappop(sooner)
                if not sooner:
                    break
                rank, i = heappop(sooner)
    left = np.array(symbols, dtype=np.int64)
    kept = left != _NONE
    counts = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))].tolist()
    flat = left[kept].tolist()
    for n, start, end in zip(places, counts, counts[1:], strict=False):
        found[n] = tuple(flat[start:end])
    return found


def encoder(vocabulary: Ranks) -> PieceTable:
    return PieceTable(vocabulary, lambda words: replay(words, vocabulary))


def decode(ids: list[int], vocabulary: Ranks) -> bytes:
    return b"".join(map(vocabulary.tokens.__getitem__, ids))


def _shared_ranks(docs: DataFrame, ranks_path: str):
    with open(ranks_path, encoding="ascii") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _map_texts(docs: DataFrame, ranks_path: str, id_col: str, text_col: str, columns: dict, row) -> DataFrame:
    """``row`` (ids as an array, vocabulary) gives every text's values of ``columns`` (name to SQL and Arrow type)."""
    shared = _shared_ranks(docs, ranks_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_ranks(shared.value)
        table = encoder(vocabulary)
        for batch in batches:
            done = 0
            for run in text_runs((x.as_py() for x in batch.column(1)), CORPUS_CHARS):
                ids, bounds = table.ids(run)
                rows = [row(ids[a:b], vocabulary) for a, b in zip(bounds, bounds[1:], strict=False)]
                made = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(columns.values())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(run)), *made], names=[id_col, *columns]
                )
                done += len(run)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"{name} {sql}" for name, (sql, _) in columns.items())])
    return docs.select(id_col, text_col).mapInArrow(work, schema)


def encode_documents(
    docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: id and ``ids``, the token ids of the whole text.

    Nothing in a text is special. Null and empty texts have no ids. Repeated
    rows and rows without an id are kept as they come, other columns aren't
    read, a very long text is encoded as a whole, and an empty table gives an
    empty table.
    """
    columns = {"ids": ("array<int>", pa.list_(pa.int32()))}
    return _map_texts(docs, ranks_path, id_col, text_col, columns, lambda ids, _: (ids.astype(np.int32),))


def decode_documents(
    encoded: DataFrame, ranks_path: str, *, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Per row of ``encoded``: id and ``content``, the bytes that its ids stand for; null ids give none."""
    shared = _shared_ranks(encoded, ranks_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_ranks(shared.value)
        for batch in batches:
            content = pa.array([decode(x.as_py() or [], vocabulary) for x in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), content], names=[id_col, "content"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(work, f"`{id_col}` {kind}, content binary")


def codec_digests(
    docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode every text in one pass and return digests instead of ids and bytes.

    Columns: id, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by one
    blank) and ``decoded_sha256`` (of the decoded bytes). Odd rows are treated
    as in :func:`encode_documents`; a text without ids gives digests of nothing.
    """

    def digest(ids: np.ndarray, vocabulary: Ranks) -> tuple:
        ids = ids.tolist()
        written = " ".join(map(str, ids)).encode()
        return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(decode(ids, vocabulary)).hexdigest()

    text = ("string", pa.string())
    columns = {"n_tokens": ("long", pa.int64()), "ids_sha256": text, "decoded_sha256": text}
    return _map_texts(docs, ranks_path, id_col, text_col, columns, digest)
