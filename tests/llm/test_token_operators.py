"""Tokens, packing and archives against the tokenizer library and exact round trips; all texts are made up."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from shoplane.llm import bpe, bpe_codec, packing, token_counts, token_ids, token_output, warc

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(odd_rows):
    draw = random.Random(1)
    alphabet = "ab 's\n\t 12.é!'tlreΣς́😀İ\xa0"
    made = ["".join(draw.choices(alphabet, k=draw.randrange(50))) for _ in range(500)]
    marks = ["<|endoftext|>", "x<|endoftext|> y<|startoftext|><|endoftext|>", "it's 'tis o'clock don't'll x''s", "a  b \n\n c   "]
    return odd_rows + [(100 + i, t) for i, t in enumerate(made + marks)]


@pytest.mark.parametrize("file", FILES)
def test_encoding_equals_the_library(documents, tokenizers_dir, texts, file):
    path = os.path.join(tokenizers_dir, file)
    library = Tokenizer.from_file(path)
    rows = [(i, t) for i, t in texts if len(t or "") < 400_000]
    encoded = [e.ids for e in library.encode_batch([t or "" for _, t in rows], add_special_tokens=False)]

    found = token_counts.token_counts(documents(rows), path, limit=512)
    expected = Counter((i, len((t or "").encode()), len(e), len(e) > 512) for (i, t), e in zip(rows, encoded, strict=True))
    assert Counter(tuple(r) for r in found.collect()) == expected

    ids = bpe_codec.encode_documents(documents(rows), path)
    assert Counter((r.doc_id, tuple(r.ids)) for r in ids.collect()) == Counter(
        (i, tuple(e)) for (i, _), e in zip(rows, encoded, strict=True)
    )
    decoded = [library.decode(e, skip_special_tokens=False) for e in encoded]
    back = bpe_codec.decode_documents(ids, path)
    assert Counter(tuple(r) for r in back.collect()) == Counter((i, d) for (i, _), d in zip(rows, decoded, strict=True))
    digests = Counter(
        (i, len(e), hashlib.sha256(np.array(e, "<u4").tobytes()).hexdigest(), hashlib.sha256(d.encode()).hexdigest())
        for (i, _), e, d in zip(rows, encoded, decoded, strict=True)
    )
    assert Counter(tuple(r) for r in bpe_codec.codec_digests(documents(rows), path).collect()) == digests
    assert token_counts.token_counts(documents([]), path, limit=1).count() == 0
    assert bpe_codec.codec_digests(documents([]), path).count() == 0


@pytest.mark.parametrize("file", FILES)
def test_every_code_point_is_encoded_as_the_library_does(tokenizers_dir, file):
    path = os.path.join(tokenizers_dir, file)
    library = Tokenizer.from_file(path)
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b {c}1" for c in points[i : i + 4000]) for i in range(0, len(points), 4000)]
    with open(path, encoding="utf-8") as stored:
        content = stored.read()
    vocabulary = bpe.load_vocabulary(content)
    ids, bounds = bpe_codec.encoder(vocabulary).ids(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert all(ids[a:b].tolist() == e for a, b, e in zip(bounds, bounds[1:], expected, strict=False))
    assert token_counts.counter(vocabulary).counts(texts).tolist() == list(map(len, expected))
    if not vocabulary.words_only:
        fast = token_ids.load_token_ids(content)
        assert all(fast(text).tolist() == e for text, e in zip(texts, expected, strict=True))


@pytest.mark.parametrize("file", FILES)
def test_words_of_one_pattern_keep_their_own_ids(tokenizers_dir, file):
    """Two words, made up, that a polynomial hash can't tell apart, also in a very long text."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    two = one.translate(str.maketrans("ab", "ba"))
    path = os.path.join(tokenizers_dir, file)
    library = Tokenizer.from_file(path)
    texts = [f"{one} {two} {one}", f"{one} {two} " + "word " * 50_000]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as stored:
        content = stored.read()
    vocabulary = bpe.load_vocabulary(content)
    ids, bounds = bpe_codec.encoder(vocabulary).ids(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == expected
    assert token_counts.counter(vocabulary).counts(texts).tolist() == list(map(len, expected))
    if not vocabulary.words_only:
        assert [token_ids.load_token_ids(content)(text).tolist() for text in texts] == expected


def test_pieces_with_one_hash_are_told_apart(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(bpe, "span_hashes", lambda data, starts, stops: np.zeros(len(starts), np.uint64))
    path = os.path.join(tokenizers_dir, FILES[0])
    with open(path, encoding="utf-8") as stored:
        table = bpe_codec.encoder(bpe.load_vocabulary(stored.read()))
    text = "one two two one three"
    assert table.ids([text])[0].tolist() == Tokenizer.from_file(path).encode(text).ids


def test_search_drains_bins():
    draw = random.Random(2)
    for _ in range(30):
        lengths = [draw.randint(1, 60) for _ in range(200)]
        bins, room = [[]], 100  # placed in order of arrival
        for i, size in enumerate(lengths):
            if size > room:
                bins.append([])
                room = 100
            bins[-1].append(i)
            room -= size
        better = packing.improve([list(b) for b in bins], lengths, 100)
        assert sorted(i for b in better for i in b) == list(range(200))
        assert all(sum(lengths[i] for i in b) <= 100 for b in better)
        assert len(better) < 0.9 * len(bins)
        assert len(packing.pack(lengths, 100)) <= -(-sum(lengths) // 100) + 1


def test_best_fit_decreasing_equals_a_plain_search():
    draw = random.Random(3)
    for _ in range(20):
        lengths = [draw.randint(1, 64) for _ in range(150)]
        rooms: list[int] = []
        for size in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= size]
            if fitting:
                rooms[rooms.index(min(fitting))] -= size
            else:
                rooms.append(64 - size)
        found = token_output.best_fit_decreasing(lengths, 64)
        assert sorted(i for b in found for i in b) == list(range(150))
        assert sorted(64 - sum(lengths[i] for i in b) for b in found) == sorted(rooms)


def _ids(tokenizers_dir, rows, end) -> list[tuple]:
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, FILES[0]))
    encoded = library.encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    return [(i, [*e.ids, end]) for (i, _), e in zip(rows, encoded, strict=True)]


def test_packed_pieces(documents, tokenizers_dir, texts):
    path, capacity = os.path.join(tokenizers_dir, FILES[0]), 256
    found = packing.pack_documents(documents(texts), path, capacity=capacity).collect()
    expected = Counter()
    for doc_id, ids in _ids(tokenizers_dir, texts, 0):
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids), capacity), len(ids)] if len(ids) > capacity else [0, len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist()
        assert sum(n for _, n in parts) <= capacity
    assert len(sequences) <= -(-sum(r.length for r in found) // capacity) + 1
    assert packing.pack_documents(documents([]), path).count() == 0


def test_packed_matrices_give_all_ids_back(documents, tokenizers_dir, texts):
    path, capacity = os.path.join(tokenizers_dir, FILES[0]), 128
    rows = [(n, t) for n, (_, t) in enumerate(texts)]
    parts = defaultdict(dict)
    for r in token_output.packed_sequences(documents(rows), path, capacity=capacity).collect():
        ids, places = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(places) == capacity and r.cu_seqlens[-1] == r.n_tokens
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            parts[doc_id][start] = ids[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    joined = {doc_id: [x for _, ids in sorted(p.items()) for x in ids] for doc_id, p in parts.items()}
    assert joined == dict(_ids(tokenizers_dir, rows, 50256))
    assert token_output.packed_sequences(documents([]), path).count() == 0


def test_archives(spark, tmp_path):
    draw = random.Random(5)
    pages = [(i, f"http://example.org/{i}", f"<p>{draw.random()}</p>" * draw.randrange(1, 400)) for i in range(900)]
    pages += [(1001, "http://e.org/a b\r\nX: y", pages[5][2]), (1000, None, pages[5][2]), (1002, "u", None), (1003, "u", "")]
    pages += [(-4, "u", "é" * 10), (None, "u", "no id"), (3, "http://example.org/3", pages[3][2])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, str(tmp_path))
    found = warc.read_archives(archives, str(tmp_path)).collect()
    assert archives.agg({"records": "sum"}).first()[0] == len(found) == len(pages)
    smallest = {}
    for page_id, _, html in pages:
        if page_id is not None:
            smallest[html or ""] = min(page_id, smallest.get(html or "", page_id))
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = smallest.get(html or "")
        again = page_id is not None and first != page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, "revisit" if again else "response", first if again else None] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected
    assert {r.page_id: r.html for r in found if r.record_type == "response" and r.page_id} == {
        i: h or "" for i, _, h in pages if i and smallest[h or ""] == i
    }
    assert warc.archive_round_trip(table.limit(0)).count() == 0


def test_archive_frames_and_damage():
    record = warc.make_record(7, "http://e.org/", b"<p>hello</p>", None, "2020-01-01T00:00:00Z")

    class Kept(io.BytesIO):
        def close(self):
            pass

    out = Kept()
    writer = warc.ArchiveWriter(out)
    records = [warc.make_record(i, "u", os.urandom(20) * 300, None, "2020-01-01T00:00:00Z") for i in range(400)]
    for r in records:
        writer.add(r)
    writer.close()
    raw = out.getvalue()
    assert int.from_bytes(raw[:4], "little") == warc.DICTIONARY_FRAME
    assert list(warc.read_records(io.BytesIO(raw))) == records
    plain = b"".join(zstandard.ZstdCompressor().compress(r) for r in records[:3])
    assert list(warc.read_records(io.BytesIO(plain))) == records[:3]
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(raw[:-5])))
    assert warc.parse_record(record)["page_id"] == 7
    for damaged in (record[:-1], record.replace(b"hello", b"hullo"), record.replace(b"WARC-Date", b"X-Date"), b"GET /" + record):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(damaged)
