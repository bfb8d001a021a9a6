"""Byte-level BPE vocabularies and fast splitting of texts into the pieces that BPE works on.

BPE never merges across pieces (a word with its leading blank, a number, a run
of symbols), and a corpus repeats its pieces many times. Texts are therefore
split with numpy, each distinct piece is encoded once for a slice of texts, and
the ids are gathered for all its occurrences. How a piece is encoded is left to
the caller.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache, lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import normalizers

from shoplane.llm.text import span_hashes, spans_equal, spread

#: A worker forgets its encoded pieces beyond this number.
CACHED_PIECES = 1_000_000

_BLANK, _LETTER, _DIGIT, _OTHER = range(4)
#: Endings that are split from the word before them.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classes() -> np.ndarray:
    """The class of every code point, as the tokenizer libraries' own patterns see it."""
    every = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], dtype="<u4").tobytes().decode("utf-32-le")
    out = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_BLANK, r"\s+")):
        single = {bytes([b]): b for b in range(256)}
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = bytes(matcher.encode_ordinary(every)).decode()
        out[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = kind
    return out


@cache
def _unknown() -> np.ndarray:
    """Code points that Python's Unicode tables don't know yet; the tokenizer library's may."""
    return np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)), dtype=bool, count=0x110000)


@cache
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    extra = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(extra)) for b in range(256)]


class Vocabulary(NamedTuple):
    """What a tokenizer file says: symbols, merges, and how texts are split before merging."""

    ids: dict[str, int]
    tokens: dict[int, str]
    merges: dict[tuple[int, int], tuple[int, int]]  # pair of ids: rank and id of the merged symbol
    suffix: str
    special: dict[str, int]
    words_only: bool  # lower-cased words without blanks, instead of pieces with their leading blank
    byte_decoder: bool

    def symbols(self, piece: bytes) -> list[int]:
        """The ids of a piece's single bytes, the last with the end-of-word suffix."""
        mapped = [byte_symbols()[b] for b in piece]
        mapped[-1] += self.suffix
        return [self.ids[c] for c in mapped]


@lru_cache(maxsize=4)
def load_vocabulary(text: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file given as text.

    Two layouts are known: byte-level pieces with leading blanks, and
    lower-cased words with a suffix; any other is refused.
    """
    spec = json.loads(text)
    model, before, norm = spec["model"], spec["pre_tokenizer"], spec["normalizer"]
    words_only = before["type"] == "Sequence"
    steps = [x["type"] for x in before.get("pretokenizers", [])]
    normal = [x["type"] for x in (norm or {}).get("normalizers", [])]
    if (before["type"], steps, normal) not in (
        ("ByteLevel", [], []),
        ("Sequence", ["Split", "ByteLevel"], ["NFC", "Replace", "Lowercase"]),
    ):
        raise ValueError(f"unknown tokenizer layout: {before['type']} {steps} {normal}")
    ids = model["vocab"]
    merges = {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    tokens = {v: k for k, v in ids.items()} | {v: k for k, v in special.items()}
    decoder = (spec["decoder"] or {}).get("type") == "ByteLevel"
    return Vocabulary(ids, tokens, merges, model["end_of_word_suffix"] or "", special, words_only, decoder)


def _pieces(texts: list[str], words_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, start and stop of every piece, and the pieces before each text (and in all)."""
    whole = "".join(texts)
    data = np.frombuffer(whole.encode("utf-8", "replace"), dtype=np.uint8)
    points = np.frombuffer(whole.encode("utf-32-le", "replace"), dtype=np.uint32)
    edges = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))))
    size = len(points)
    if size == 0:
        none = np.zeros(0, dtype=np.int64)
        return data, none, none, np.zeros(len(texts) + 1, dtype=np.int64)
    kind = _classes()[points]
    edge = np.zeros(size + 1, dtype=bool)
    edge[edges] = True
    start = np.ones(size, dtype=bool)
    start[1:] = (kind[1:] != kind[:-1]) | edge[1:-1]
    if words_only:
        start |= kind == _DIGIT
    else:
        # The blank before a word belongs to the word; any other white space there stands alone.
        led = np.flatnonzero(start[1:] & (kind[1:] != _BLANK) & (kind[:-1] == _BLANK) & ~edge[1:-1]) + 1
        start[led - 1] = True
        start[led[points[led - 1] == 32]] = False
    # Endings such as 's after a piece that stops at the apostrophe.
    quotes = np.flatnonzero((points == 39) & start)
    for ending in _ENDINGS if len(quotes) else ():
        at = quotes[quotes + len(ending) < size]
        for i, char in enumerate(ending, 1):
            at = at[(points[at + i] == ord(char)) & ~edge[at + i]]
        start[at + 1] = False
        after = at + len(ending) + 1
        start[after[after < size]] = True
    starts = np.flatnonzero(start)
    stops = np.append(starts[1:], size)
    if words_only:
        keep = kind[starts] != _BLANK
        starts, stops = starts[keep], stops[keep]
    bounds = np.searchsorted(starts, edges)
    if len(data) != size:  # from code points to bytes
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        starts, stops = at[starts], at[stops]
    return data, starts, stops, bounds


def _normal(text: str) -> str:
    """Composed and lower-cased letter by letter (a closing sigma has no form of its own)."""
    if text.isascii():
        return text.lower()
    if _unknown()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)].any():
        return normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str(text)
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class PieceTable:
    """Encodes distinct pieces through ``encode`` (a list of pieces to a list of results) and remembers them."""

    def __init__(self, vocabulary: Vocabulary, encode: Callable[[list[bytes]], Iterable]):
        self.vocabulary = vocabulary
        self.encode = encode
        self.known: dict[bytes, object] = {}

    def lookup(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
        """Results of the distinct pieces, the distinct piece at every place, and the places before each text."""
        if self.vocabulary.words_only:
            texts = [_normal(x) for x in texts]
        data, starts, stops, bounds = _pieces(texts, self.vocabulary.words_only)
        raw = data.tobytes()
        _, first, place = np.unique(span_hashes(data, starts, stops), return_index=True, return_inverse=True)
        if not spans_equal(data, starts, stops, first[place]):  # different pieces share a hash
            numbers: dict[bytes, int] = {}
            spans = zip(starts.tolist(), stops.tolist(), strict=True)
            place = np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in spans])
            _, first = np.unique(place, return_index=True)
        pieces = [raw[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist(), strict=True)]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        known = self.known
        new = [piece for piece in pieces if piece not in known]
        if new:
            known.update(zip(new, self.encode(new), strict=True))
        return [known[piece] for piece in pieces], place, bounds

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, where ``encode`` gives counts; special strings count as one."""
        parts, owner, special = self._segments(texts)
        found, place, bounds = self.lookup(parts)
        sums = np.concatenate(([0], np.cumsum(np.array(found, dtype=np.int64)[place])))
        per_part = np.diff(sums[bounds]) + (special >= 0)
        return np.bincount(owner, weights=per_part, minlength=len(texts)).astype(np.int64)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other and where each text begins, where ``encode`` gives lists of ids."""
        parts, owner, special = self._segments(texts)
        found, place, bounds = self.lookup(parts)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(lengths.sum()))
        each = lengths[place]
        ids = flat[spread((np.cumsum(lengths) - lengths)[place], each)]
        ends = np.concatenate(([0], np.cumsum(each)))[bounds]
        marks = np.flatnonzero(special >= 0)
        if len(marks):
            ids = np.insert(ids, ends[marks], special[marks])
            ends = ends + np.concatenate(([0], np.cumsum(special >= 0)))
        last = np.searchsorted(owner, np.arange(len(texts)), side="right")
        return ids, np.concatenate(([0], ends[last]))

    def _segments(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Texts cut around special strings: the parts, their texts, and the special id a part stands for, or -1."""
        marks = self.vocabulary.special
        if not any(mark in text for text in texts for mark in marks):
            return texts, np.arange(len(texts)), np.full(len(texts), -1)
        cut = re.compile("(" + "|".join(map(re.escape, sorted(marks, key=len, reverse=True))) + ")")
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            for k, part in enumerate(cut.split(text)):
                parts.append("" if k % 2 else part)
                owner.append(i)
                special.append(marks[part] if k % 2 else -1)
        return parts, np.array(owner), np.array(special)


def text_runs(texts: Iterable[str | None], max_chars: int = 1 << 20) -> Iterable[list[str]]:
    """Runs of whole texts of about ``max_chars``; null counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= max_chars:
            yield run
            run, size = [], 0
    if run:
        yield run
