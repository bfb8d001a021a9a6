"""Merge replay against the tiktoken library; texts and rank tables are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import pytest
import tiktoken

from shoplane.llm import merge_replay

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, encoding="ascii") as file:
        ranks = merge_replay.load_ranks(file.read()).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents_are_encoded_as_the_library_does(documents, path, library, odd_rows):
    draw = random.Random(1)
    alphabet = "ab 's\n\t 12.é!'tlreΣς́😀İ\xa0"
    rows = odd_rows + [(100 + i, "".join(draw.choices(alphabet, k=draw.randrange(60)))) for i in range(600)]
    encoded = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    ids = merge_replay.encode_documents(documents(rows), path)
    assert Counter((r.doc_id, tuple(r.ids)) for r in ids.collect()) == Counter((i, tuple(e)) for i, e, _ in encoded)
    back = merge_replay.decode_documents(ids, path).collect()
    assert Counter((r.doc_id, bytes(r.content)) for r in back) == Counter((i, t) for i, _, t in encoded)
    digests = merge_replay.codec_digests(documents(rows), path).collect()
    assert Counter(map(tuple, digests)) == Counter(
        (i, len(e), hashlib.sha256(" ".join(map(str, e)).encode()).hexdigest(), hashlib.sha256(t).hexdigest())
        for i, e, t in encoded
    )
    assert merge_replay.codec_digests(documents([]), path).count() == 0


def test_every_code_point(path, library):
    with open(path, encoding="ascii") as file:
        table = merge_replay.encoder(merge_replay.load_ranks(file.read()))
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b {c}1" for c in points[i : i + 4000]) for i in range(0, len(points), 4000)]
    ids, bounds = table.ids(texts)
    assert all(
        ids[a:b].tolist() == library.encode_ordinary(t) for a, b, t in zip(bounds, bounds[1:], texts, strict=False)
    )


def test_ranks_in_any_order():
    """A merge may bring up a lower rank than its own; plain search for the lowest rank tells what is right."""
    draw = random.Random(2)
    for _ in range(300):
        longer = {"".join(draw.choices("abc", k=draw.randrange(2, 6))).encode() for _ in range(draw.randrange(3, 30))}
        ranks = {bytes([b]): b for b in range(256)} | {t: 256 + n for n, t in enumerate(sorted(longer, key=lambda _: draw.random()))}
        lines = "\n".join(f"{base64.b64encode(t).decode()} {r}" for t, r in ranks.items())
        words = ["".join(draw.choices("abc", k=draw.randrange(1, 40))).encode() for _ in range(20)]
        expected = []
        for word in words:
            parts = [word] if word in ranks else [word[i : i + 1] for i in range(len(word))]
            while True:
                pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]
                if not pairs:
                    break
                _, i = min(pairs)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            expected.append(tuple(ranks[p] for p in parts))
        assert merge_replay.replay(words, merge_replay.load_ranks(lines)) == expected
