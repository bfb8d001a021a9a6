"""BPE encoding and decoding with a pair occurrence index.

The distinct new pieces of a run of texts are laid out in one symbol array. An
index maps every adjacent pair to all its positions; active pairs are applied in
ascending merge rank, each at all its positions at once, and only the lists of
the neighbouring pairs change. Decoding turns ids back into text the way the
vocabulary's decoder says.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplane.llm.bpe import PieceTable, Vocabulary, byte_symbols, load_vocabulary, text_runs


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[tuple[int, ...]]:
    """The ids of every piece.

    Merges of higher rank only ever build on lower ones, so taking ranks in
    ascending order over all pieces gives each piece what it gets alone.
    """
    merges = vocabulary.merges
    symbols: list[int] = []
    bounds = [0]
    for piece in pieces:
        symbols += vocabulary.symbols(piece)
        symbols.append(-1)  # no pair reaches over it
        bounds.append(len(symbols))
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
        if pair in merges:
            places[pair].append(i)
    active = [(*merges[pair], pair) for pair in places]
    heapify(active)
    while active:
        _, merged, pair = heappop(active)
        left, right = pair
        for i in sorted(places.pop(pair, ())):
            j = after[i]
            if symbols[i] != left or symbols[j] != right:
                continue  # went into another merge
            symbols[i], symbols[j] = merged, -2
            k = after[i] = after[j]
            before[k] = i
            for at, new in ((i, (merged, symbols[k])), (before[i], (symbols[before[i]], merged))):
                if at >= 0 and new in merges:
                    if new not in places:
                        heappush(active, (*merges[new], new))
                    places[new].append(at)
    return [tuple(s for s in symbols[a : b - 1] if s >= 0) for a, b in zip(bounds, bounds[1:], strict=False)]


def encoder(vocabulary: Vocabulary) -> PieceTable:
    return PieceTable(vocabulary, lambda pieces: encode_pieces(pieces, vocabulary))


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """Text of ``ids``, special tokens included.

    A byte-level decoder joins the tokens' bytes; a vocabulary without a
    decoder gives its tokens with blanks between them.
    """
    if not vocabulary.byte_decoder:
        if len(ids) < 2:
            return "".join(vocabulary.tokens[i] for i in ids)
        return " ".join(itemgetter(*ids)(vocabulary.tokens))
    back = {c: b for b, c in enumerate(byte_symbols())}
    raw = bytearray()
    for i in ids:
        token = vocabulary.tokens[i]
        raw += token.encode() if i in vocabulary.special.values() else bytes(back[c] for c in token)
    return raw.decode("utf-8", "replace")


def _map_texts(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, columns: list[tuple], row) -> DataFrame:
    """Run ``row`` (ids as uint32, vocabulary) for every text; its values fill ``columns`` (name, SQL type, Arrow type)."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(shared.value)
        table = encoder(vocabulary)
        for batch in batches:
            done = 0
            for run in text_runs(x.as_py() for x in batch.column(1)):
                ids, bounds = table.ids(run)
                rows = [row(ids[a:b], vocabulary) for a, b in zip(bounds, bounds[1:], strict=False)]
                made = [pa.array([r[i] for r in rows], kind) for i, (_, _, kind) in enumerate(columns)]
                part = batch.column(0).slice(done, len(run))
                yield pa.RecordBatch.from_arrays([part, *made], names=[id_col, *(c[0] for c in columns)])
                done += len(run)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"{name} {sql}" for name, sql, _ in columns)])
    return docs.select(id_col, text_col).mapInArrow(work, schema)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: id and ``ids``, the token ids of the whole text (none for null or empty texts).

    No begin or end token is added; special strings inside a text become their
    ids. Repeated rows and null ids are kept as they come.
    """
    return _map_texts(
        docs, tokenizer_path, id_col, text_col, [("ids", "array<int>", pa.list_(pa.int32()))],
        lambda ids, _: (ids.astype(np.int32),),
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Per row of ``encoded``: id and ``text``, decoded from its ids; null ids give an empty text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(shared.value)
        for batch in batches:
            texts = pa.array([decode(x.as_py() or [], vocabulary) for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=[id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(work, f"`{id_col}` {kind}, text string")


def codec_digests(
    docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode every text in one pass and return digests instead of ids and texts.

    Columns: id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text).
    """

    def digest(ids: np.ndarray, vocabulary: Vocabulary) -> tuple:
        text = decode(ids.tolist(), vocabulary)
        return (
            len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
        )

    columns = [
        ("n_tokens", "long", pa.int64()), ("ids_sha256", "string", pa.string()), ("decoded_sha256", "string", pa.string()),
    ]
    return _map_texts(docs, tokenizer_path, id_col, text_col, columns, digest)
