"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are densities of insulting words, their nearness to words that
address the reader, and rates of capitals, punctuation and obfuscated spelling.
A general list of insults is extended with words and stems that labelled
documents use for insults, in whatever language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shoplane.llm.rows import free_name
from shoplane.llm.text import Texts, owners, slices, word_spans
from shoplane.session import run_dir

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 16_000
#: A learned stem is in this many toxic documents at least, and this share of the documents that have it are toxic.
STEM_DOCUMENTS, STEM_PRECISION = 4, 0.9
#: Letters (bytes) that learned stems have.
STEM_BYTES = (4, 5, 6, 8)
#: Words between an insult and the address that make them near.
NEAR = 4

INSULTS = (
    "asshole bastard bitch clown coward creep degenerate disgusting dumb fool freak garbage idiot idiotic imbecile "
    "jerk loser moron pathetic pig scum stupid trash ugly vermin worthless "
    "abschaum arschloch dummkopf trottel versager connard imbécile ordure salaud basura estúpido idiota imbécil"
).split()
ADDRESS = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton ta vous votre tú te usted ustedes".split()

FEATURES = (
    "log_words", "insults", *(f"stems_{n}" for n in STEM_BYTES), "log_hits", "address", "near_address", "capitals",
    "punctuation", "exclamation", "obfuscated",
)

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT
_LOWER = np.where(_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint64)


#: Code points of scripts that put no blanks between words: Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese, Japanese,
#: Chinese, Yi, Javanese and Cham.
_UNSPACED_RANGES = (
    (0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1940, 0x19DF), (0x1A00, 0x1AAF), (0x1B00, 0x1B7F),
    (0x3040, 0x312F), (0x31C0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xAADF), (0xF900, 0xFAFF),
    (0xFF40, 0xFF9F), (0x20000, 0x3FFFF),
)
#: By the first two bytes of a character, which tell its block of 64 (or 4,096) code points.
_UNSPACED = np.zeros((256, 256), dtype=bool)
for _first, _last in _UNSPACED_RANGES:
    for _point in range(_first, _last + 1, 64):
        _UNSPACED[tuple(chr(_point).encode()[:2])] = True


def word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first eight bytes of every run of letters, lower-cased, as one number; the words before each text; the stops.

    In scripts without blanks a word may begin at every character: each gives a
    key of up to four characters, of two bytes each.
    """
    data = texts.data
    at = np.flatnonzero(data[:-1] >= 0xE0)
    at = at[_UNSPACED[data[at], data[at + 1]]]
    if len(at):
        unspaced, ends = _character_keys(texts, at)
        data = data.copy()
        for i in range(4):
            data[(at + i)[at + i < ends]] = 32
    starts, stops, bounds = word_spans(texts._replace(data=data), ~_LETTER)
    keys = np.zeros(len(starts), dtype=np.uint64)
    for i in range(8):
        inside = np.flatnonzero(starts + i < stops)
        keys[inside] |= _LOWER[data[starts[inside] + i]] << np.uint64(8 * i)
    if len(at):
        starts = np.concatenate((starts, at))
        order = np.argsort(starts, kind="stable")
        keys, stops = np.concatenate((keys, unspaced))[order], np.concatenate((stops, ends))[order]
        bounds = np.searchsorted(starts[order], texts.offsets)
    return keys, bounds, stops


def _character_keys(texts: Texts, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the characters (of three or four bytes) that begin ``at``: keys of each with the next three, and their ends."""
    data = np.concatenate((texts.data, np.zeros(3, np.uint8)))
    ends = np.minimum(at + np.where(data[at] >= 0xF0, 4, 3), len(texts.data))
    point = np.zeros(len(at), dtype=np.uint64)
    for i in range(4):
        inside = at + i < ends
        point[inside] = point[inside] << np.uint64(6) | data[at[inside] + i] & np.uint64(0x3F)
    # The second byte is never that of an unaccented letter, nor 0.
    code = point >> np.uint64(7) & np.uint64(0xFF) | (point & np.uint64(0x7F) | np.uint64(0x80)) << np.uint64(8)
    keys, joined = code.copy(), np.ones(len(at), dtype=bool)
    follows = np.zeros(len(at), dtype=bool)  # the next character is right behind, in the same text
    follows[:-1] = (at[1:] == ends[:-1]) & ~np.isin(at[1:], texts.offsets)
    for i in range(1, min(4, len(at))):
        joined[: len(at) - i] &= follows[i - 1 : len(at) - 1]
        joined[len(at) - i :] = False
        which = np.flatnonzero(joined)
        keys[which] |= code[which + i] << np.uint64(16 * i)
    return keys, ends


def _stem(keys: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` bytes of words; 0 for shorter words (a word of eight bytes or less is its own last stem)."""
    if size == 8:
        return keys
    long = keys >> np.uint64(8 * (size - 1)) > 0
    return np.where(long, keys & np.uint64((1 << 8 * size) - 1), np.uint64(0))


def _known(words: list[str]) -> np.ndarray:
    table = pa.array([" ".join(words)])
    return np.unique(word_keys(next(slices(table)))[0])


def features(texts: Texts, stems: dict[int, np.ndarray]) -> np.ndarray:
    """A row of :data:`FEATURES` for every text."""
    keys, bounds, _ = word_keys(texts)
    words = np.diff(bounds)
    per_word, text = np.maximum(words, 1), owners(bounds)

    def sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[at])

    insult = np.isin(keys, _known(INSULTS))
    columns = [np.log1p(words), sums(insult, bounds) / per_word]
    hit = insult
    for size in STEM_BYTES:
        found = np.isin(_stem(keys, size), stems[size])
        columns.append(sums(found, bounds) / per_word)
        hit = hit | found
    address = np.isin(keys, _known(ADDRESS))
    near = np.zeros(len(keys), dtype=bool)
    for gap in range(1, NEAR + 1):
        same = text[gap:] == text[:-gap]
        near[gap:] |= same & address[:-gap]
        near[:-gap] |= same & address[gap:]
    columns += [np.log1p(sums(hit, bounds)), sums(address, bounds) / per_word, sums(hit & near, bounds) / per_word]

    data, edges = texts.data, texts.offsets
    letters = np.maximum(sums(_LETTER[data], edges), 1)
    size = np.maximum(np.diff(edges), 1)
    # A digit or sign between two letters, as in "st*pid".
    odd = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        letter = _LETTER[data]
        odd[1:-1] = letter[:-2] & letter[2:] & (_DIGIT | _PUNCTUATION)[data[1:-1]] & ~np.isin(data[1:-1], list(b"'-"))
    columns += [
        sums(_CAPITAL[data], edges) / letters, sums(_PUNCTUATION[data], edges) / size,
        sums((data == 33) | (data == 63), edges) / size, sums(odd, edges) / per_word,
    ]
    return np.column_stack(columns)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (``n``) by ``size``, ``stem``, ``half`` and ``toxic``, from columns ``text``, ``half`` and ``toxic``."""
    for batch in batches:
        kinds = 2 * batch.column(1).to_numpy().astype(np.int64) + batch.column(2).to_numpy()
        for texts in slices(batch.column(0)):
            keys, bounds, _ = word_keys(texts)
            text = owners(bounds)
            for size in STEM_BYTES:
                own = _stem(keys, size)
                pairs = np.unique(np.column_stack((own.view(np.int64), text)), axis=0)
                found, n = np.unique(
                    np.column_stack((pairs[:, 0], kinds[texts.first : texts.last][pairs[:, 1]])), axis=0, return_counts=True
                )
                columns = (np.full(len(n), size), found[:, 0], found[:, 1] // 2, found[:, 1] % 2, n)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "stem", "half", "toxic", "n"])


def _find_stems(sample: DataFrame) -> list[dict[int, np.ndarray]]:
    """Stems that toxic documents use and others don't: as the first half tells, as the second does, and as both do."""
    counts = sample.select("text", "half", "toxic").mapInArrow(
        _count_stems, "size long, stem long, half long, toxic long, n long"
    ).where("stem <> 0")
    halves = {"first": F.col("half") == 0, "second": F.col("half") == 1, "both": F.lit(True)}
    sums = counts.groupBy("size", "stem").agg(*[
        F.sum(F.when(part & (F.col("toxic") >= least), F.col("n")).otherwise(0)).alias(f"{name}_{what}")
        for name, part in halves.items() for what, least in (("toxic", 1), ("all", 0))
    ])
    telling = [
        ((F.col(f"{name}_toxic") >= STEM_DOCUMENTS) & (F.col(f"{name}_toxic") >= STEM_PRECISION * F.col(f"{name}_all"))).alias(name)
        for name in halves
    ]
    rows = sums.select("size", "stem", *telling).where("first or second or both").collect()  # the sample is bounded
    return [
        {size: np.array(sorted(r.stem for r in rows if r["size"] == size and r[name]), dtype=np.int64).view(np.uint64) for size in STEM_BYTES}
        for name in halves
    ]


class ToxicityModel(NamedTuple):
    """Learned stems by length, trees and calibration."""

    stems: dict[int, np.ndarray]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with ``score_col``, from 0 to 1; every row and column stays."""
        work, chance = free_name(docs, f"{score_col}_features"), free_name(docs, f"{score_col}_chance")
        with_features = _add_features(docs, self.stems, text_col, work)
        scored = _chances(self.trees, with_features.withColumn(work, array_to_vector(work)), work, chance).drop(work)
        scored = self.calibration.setFeaturesCol(chance).setPredictionCol(score_col).transform(scored)
        return scored.withColumn(score_col, F.greatest(F.lit(0.0), F.least(F.lit(1.0), score_col))).drop(chance)


def _chances(trees: GBTClassificationModel, rows: DataFrame, features_col: str, out_col: str) -> DataFrame:
    """``rows`` with what the trees say, before calibration."""
    trees = trees.setFeaturesCol(features_col).setPredictionCol("").setProbabilityCol(out_col).setRawPredictionCol("")
    return trees.transform(rows).withColumn(out_col, vector_to_array(out_col)[1])


def _add_features(docs: DataFrame, stems: dict[int, np.ndarray], text_col: str, out_col: str) -> DataFrame:
    at = docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [features(texts, stems) for texts in slices(batch.column(at))]
            if made:
                rows = np.concatenate(made)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()), pa.array(rows.ravel())
                )
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, out_col])

    schema = StructType([*docs.schema.fields, StructField(out_col, ArrayType(DoubleType()))])
    return docs.mapInArrow(work, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS, id_col: str = "doc_id") -> ToxicityModel | None:
    """Fit on at most ``rows`` documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    Rows are picked by a hash of their id and fall into halves. Each half's
    features count the stems that the other half tells, so the trees see stems
    as strong as they are on unseen text, and scores are calibrated on what
    trees of the other half say. ``None`` where either half lacks either kind.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "toxicity")
    picked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    picked = picked.withColumn("draw", F.xxhash64("doc_id")).orderBy("draw").limit(rows)
    # At most ``rows`` short rows; texts stay where they are until they are picked.
    docs.select(F.col(id_col).alias("doc_id"), F.col("text")).join(F.broadcast(picked), "doc_id").select(
        "text", F.col("toxic").cast("long").alias("toxic"), F.pmod(F.shiftright("draw", 8), F.lit(2)).cast("long").alias("half")
    ).write.parquet(folder)
    sample = spark.read.parquet(folder)
    first, second, both = _find_stems(sample)
    parts = [_add_features(sample.where(F.col("half") == half), stems, "text", "found") for half, stems in ((0, second), (1, first))]
    parts[0].unionByName(parts[1]).select(
        "half", array_to_vector("found").alias("features"), F.col("toxic").cast("double").alias("label")
    ).write.parquet(f"{folder}-features")
    stored = spark.read.parquet(f"{folder}-features").coalesce(4).cache()
    if stored.select("half", "label").distinct().count() < 4:
        stored.unpersist()
        return None
    fitted = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, cacheNodeIds=False)
    unseen = [
        _chances(fitted.fit(stored.where(F.col("half") != half)), stored.where(F.col("half") == half), "features", "chance")
        for half in (0, 1)
    ]
    calibration = IsotonicRegression(featuresCol="chance").fit(unseen[0].unionByName(unseen[1]).select("label", "chance"))
    trees = fitted.fit(stored)
    stored.unpersist()
    return ToxicityModel(both, trees, calibration)


def held_out(doc_id: Column) -> Column:
    """Rows that no model learns labels from: a quarter, by the CRC-32 of the id as text."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def score_documents(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``docs`` with a toxicity ``score_col`` from 0 to 1, learned from the labels of rows that aren't held out.

    Null and empty texts are scored like any text without words. Without toxic
    and other labels to learn from, every score is 0. All rows and columns stay;
    repeated rows score alike, very long texts are read whole, and an empty table
    gives an empty table.
    """
    model = fit_toxicity(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), labels.where(~held_out(F.col("doc_id")))
    )
    if model is None:
        return docs.withColumn(score_col, F.lit(0.0))
    return model.score(docs, text_col=text_col, score_col=score_col)
