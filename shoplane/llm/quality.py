"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Rolling 64-bit hashes of several n-gram lengths are compared inside each text;
the characters of words that repeated n-grams cover, and of repeated lines, are
held against limits that are stricter for longer n-grams. All texts of a slice
are handled together in numpy; rows pass through in place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplane.llm.text import Texts, mix, owners, slices, span_hashes, window_hashes, word_spans

#: Most of a text's word characters that may lie in repeats of n-grams of each length. First copies don't count, so a
#: passage found twice may make up twice as much. One repeated line in a short, good text stays below the limits.
NGRAM_LIMITS = {5: 0.225, 6: 0.224, 7: 0.223, 8: 0.222, 9: 0.221, 10: 0.22}
#: Most of a text's word characters that may lie in repeated lines, without their first copies.
LINE_LIMIT = 0.22
LEAST_WORDS = 50
#: Most words, in percent, that may lie in 3-word windows found twice or more.
REPEAT_PERCENT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between the bounds of each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item: whether an equal one came earlier in its text, and whether it is there twice or more."""
    keys = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, place, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), dtype=bool)
    later[first] = False
    return later, (count > 1)[place]


def _covered(windows: np.ndarray, width: int, words: int) -> np.ndarray:
    """Words inside the windows (of ``width`` words) that are flagged."""
    change = np.zeros(words + 1, dtype=np.int64)
    at = np.flatnonzero(windows)
    change[at] += 1
    change[at + width] -= 1
    return np.cumsum(change[:-1]) > 0


def measure(texts: Texts, ngram_limits: Mapping[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT) -> dict:
    """Columns of :func:`quality_report` but the id, for a slice of texts."""
    data = texts.data
    starts, stops, bounds = word_spans(texts)
    text, words = owners(bounds), len(starts)
    hashes = span_hashes(data, starts, stops)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # code points before each byte
    chars = points[stops] - points[starts]
    chars_before = np.concatenate(([0], np.cumsum(chars)))
    word_chars = np.diff(chars_before[bounds])
    n_words = np.diff(bounds)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    ends = np.sort(np.concatenate((breaks, texts.offsets[1:])))
    # A text's end counts from the line's own start on: an empty text before it ends where it begins.
    line_stops = ends[np.searchsorted(ends, line_starts + (data[line_starts] != 10))]
    a, b = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_stops)
    full = a < b
    line_text = text[a[full]]
    later, _ = _repeats(span_hashes(data, line_starts[full], line_stops[full]), line_text)
    n_dup_lines = np.bincount(line_text[later], minlength=len(n_words))
    line_chars = chars_before[b[full]] - chars_before[a[full]]
    in_lines = np.bincount(line_text[later], weights=line_chars[later], minlength=len(n_words))

    # A longer n-gram can only repeat where all 3-word windows in it do.
    several = np.zeros(words, dtype=bool)
    whole = np.flatnonzero(text[2:] == text[: max(words - 2, 0)])
    several[whole] = _repeats(window_hashes(hashes, 3)[whole], text[whole])[1]
    before = np.concatenate(([0], np.cumsum(several)))

    def repeated(width: int) -> np.ndarray:
        """Words inside windows of ``width`` words that equal an earlier one of their text."""
        inner = width - 2
        at = np.flatnonzero(before[inner:] - before[:-inner] == inner) if words >= inner else whole[:0]
        keys = np.zeros(len(at), dtype=np.uint64)
        for i in range(width):
            keys = mix(keys * np.uint64(3) + hashes[at + i])
        flagged = np.zeros(max(words - width + 1, 0), dtype=bool)
        flagged[at] = _repeats(keys, text[at])[0]
        return _covered(flagged, width, words)

    n_repeat_words = _per_text(_covered(several[: max(words - 2, 0)], 3, words), bounds)
    base_failed = (n_words < LEAST_WORDS) | (100 * n_repeat_words > REPEAT_PERCENT * n_words)
    kept = ~base_failed & (in_lines <= line_limit * word_chars)
    worst = np.zeros(len(n_words))
    for width, limit in ngram_limits.items():
        share = _per_text(chars * repeated(width), bounds) / np.maximum(word_chars, 1)
        worst = np.maximum(worst, share)
        kept &= share <= limit
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": _per_text(_SYMBOL[data], texts.offsets),
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": base_failed, "kept": kept,
        "repeat_share": worst, "line_share": in_lines / np.maximum(word_chars, 1),
    }


def quality_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, counts, shares of repeated text and the verdict.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 3-word windows found twice or more),
    ``base_failed`` (too short, or too many such words), ``kept``,
    ``repeat_share`` (the largest share of characters in repeats over the n-gram
    lengths) and ``line_share``. Null and empty texts have no words and are not
    kept. Every row gives one row, also repeated ones and those without an id.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                found = measure(texts)
                ids = batch.column(0).slice(texts.first, texts.last - texts.first)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], names=[id_col, *found])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        work,
        f"`{id_col}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, repeat_share double, line_share double",
    )


def keep_good(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text the rules keep."""
    at = docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [measure(texts)["kept"] for texts in slices(batch.column(at))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(work, docs.schema)
