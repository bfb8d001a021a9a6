"""Duplicates, quality, toxicity and sharding against brute-force versions; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shoplane.llm import exact_dedup, ngram_join, quality, sharding, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _varied(seed: int) -> list[tuple[int, str]]:
    """Texts that share passages and frequent words, with copies edited more and less."""
    draw = random.Random(seed)
    common = [f"w{i}" for i in range(12)]
    passage = " ".join(draw.choices(common, k=14))
    rows = []
    for base in range(40):
        words = [draw.choice(common) if draw.random() < 0.6 else f"r{draw.randrange(5000)}" for _ in range(draw.choice([2, 6, 9, 30, 80]))]
        for _ in range(draw.choice([1, 1, 4, 9])):
            copy = [w if draw.random() > 0.02 else draw.choice(common) for w in words]
            text = " ".join(copy) + (" " + passage if draw.random() < 0.4 else "")
            rows.append((len(rows) * 3 + base % 2, text.upper() if draw.random() < 0.2 else text))
    return rows


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def _components(rows) -> dict[int, tuple[int, int]]:
    sets = {doc_id: _shingles(text) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                changed = True
    return {doc_id: (len(sets[doc_id]), root[doc_id]) for doc_id in sets}


def test_ngram_join_deals_copies_over_all_tasks():
    """Copies of one text, made up, with an id that is missing."""
    rows = pa.RecordBatch.from_arrays([pa.array([None, *range(1, 4000)], pa.int64()), pa.array(["a b c d e f"] * 4000)], names=["i", "t"])
    made = pa.Table.from_batches(ngram_join._requests(5, np.zeros(0, np.uint64), 16)([rows]))
    members = made.filter(pc.is_valid(made.column("text_key"))).column("bucket").to_numpy()
    assert len(members) == 4000 and np.bincount(members, minlength=16).min() > 150


@pytest.mark.parametrize("seed, frequent", [(1, 6), (2, 1), (3, 2)])
def test_ngram_join_finds_every_component(documents, monkeypatch, seed, frequent):
    monkeypatch.setattr(ngram_join, "BLOCK_TOKENS", 300)  # meetings of several blocks
    monkeypatch.setattr(ngram_join, "BUCKET_TOKENS", 500)
    monkeypatch.setattr(ngram_join, "COMMON_TEXTS", 10)
    rows = _varied(seed)
    joined = ngram_join.ngram_join(documents(rows), frequent_level=frequent)  # low: combinations are used
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in joined.collect()}
    assert found == _components(rows)


def test_signatures_of_similar_sets_meet():
    """Any two sets that are similar enough share an index key, whatever the frequency of their tokens."""
    draw = np.random.default_rng(4)
    met = 0
    for _ in range(3000):
        universe = draw.integers(0, 1 << 48, 400, dtype=np.uint64)
        level = {int(t): int(x) for t, x in zip(universe, draw.integers(1, 12, 400), strict=True)}
        size = int(draw.integers(2, 120))
        one = draw.choice(universe, size, replace=False)
        keep = one[: int(draw.integers(int(size * 0.7), size + 1))]
        two = np.union1d(keep, draw.choice(universe, int(draw.integers(0, size // 4 + 1)), replace=False))
        both = len(np.intersect1d(one, two))
        if 100 * both < 75 * len(np.union1d(one, two)) or set(one) == set(two):
            continue
        keys = [
            ngram_join.signatures(s, np.array([level[int(t)] for t in s], dtype=np.uint8), len(s), 75) for s in (one, two)
        ]
        assert keys[0] is not None and keys[1] is not None
        assert len(np.intersect1d(*keys))
        met += 1
    assert met > 500


def test_ngram_join_odd_rows(documents, odd_rows):
    rows = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.ngram_join(documents(odd_rows)).collect()}
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 5), (6, 1, 6), (7, 1, 7), (8, 1, 7), (None, 0, None)} <= rows
    assert ngram_join.ngram_join(documents([])).count() == 0
    kept = ngram_join.drop_near_duplicates(documents(odd_rows))
    assert 8 not in {r.doc_id for r in kept.collect()} and "bucket" in kept.columns


def test_words_of_one_pattern_differ(documents):
    """Two words, made up, that a polynomial hash can't tell apart."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    two = one.translate(str.maketrans("ab", "ba"))
    joined = ngram_join.ngram_join(documents([(1, one), (2, two), (3, one)]))
    assert {r.doc_id: r.component_id for r in joined.collect()} == {1: 1, 2: 2, 3: 1}
    report = quality.quality_report(documents([(1, f"{one}\n{two}"), (2, f"{one}\n{one}")]))
    assert {r.doc_id: r.n_dup_lines for r in report.collect()} == {1: 0, 2: 1}


def test_exact_duplicates_match_brute_force(documents, odd_rows):
    long = "".join(f"Sentence {i} of a long text. " for i in range(9000))
    rows = [*odd_rows, (20, long), (21, long.replace(" ", "\n")), (22, long + "."), (23, " " + long), (24, "")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = Counter()
    for doc_id, text in rows:
        plain = "".join(WORD.findall(text or ""))
        keep = min(groups[plain], key=lambda x: x[:3])
        expected[doc_id, keep[3], len(groups[plain]), doc_id == keep[3], hashlib.sha256(plain.encode()).hexdigest()] += 1
    found = exact_dedup.exact_duplicates(documents(rows))
    assert Counter(tuple(r) for r in found.collect()) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert exact_dedup.exact_duplicates(documents([])).count() == 0
    kept = exact_dedup.drop_exact_duplicates(documents([(1, "a b"), (2, "ab"), (3, "c")]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, ngram_join.drop_near_duplicates])
def test_copies_are_dropped_row_by_row(documents, drop):
    """Ids that are missing, or that rows with the same and with other texts share."""
    rows = [
        (None, "first text"), (None, "first text"), (None, "other text"), (None, "third text"), (9, "third text"),
        (4, "fourth text"), (4, "fourth text"), (5, "fourth text"), (5, "fifth text"), (2, "fifth text"), (5, "sixth text"),
    ]
    table = documents(rows)
    kept = drop(table)
    assert kept.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([
        (None, "first text"), (None, "other text"), (9, "third text"), (4, "fourth text"), (2, "fifth text"), (5, "sixth text"),
    ])


def _quality(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen, copies, again = set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            again += (line in seen) * sum(map(len, WORD.findall(line)))
            seen.add(line)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    chars, worst, few = sum(map(len, words)), 0.0, True
    for width in quality.NGRAM_LIMITS:
        found, repeated = set(), set()
        for i in range(len(words) - width + 1):
            gram = tuple(words[i : i + width])
            if gram in found:
                repeated |= set(range(i, i + width))
            found.add(gram)
        share = sum(len(words[j]) for j in repeated) / max(chars, 1)
        worst, few = max(worst, share), few and share <= quality.NGRAM_LIMITS[width]
    line_share = again / max(chars, 1)
    kept = not failed and few and line_share <= quality.LINE_LIMIT
    return len(words), chars, sum(c in "#*$%&|<>" for c in text), copies, len(inside), failed, round(worst, 9), round(line_share, 9), kept


def test_quality_counts_match_brute_force(documents, odd_rows):
    draw = random.Random(6)
    parts = ["a", "b ", "é", "\n", "\n\n", " c ", "#", "\t", "\x0b", "a b c d e f", "one two three four five six seven\n"]
    rows = odd_rows + [(100 + i, "".join(draw.choices(parts, k=draw.randrange(90)))) for i in range(400)]
    report = quality.quality_report(documents(rows)).collect()
    found = Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, round(r.repeat_share, 9),
         round(r.line_share, 9), r.kept)
        for r in report
    )
    assert found == Counter((doc_id, *_quality(text)) for doc_id, text in rows)
    assert not any(r.kept and r.base_failed for r in report)
    kept = {r.doc_id for r in report if r.kept}
    assert {r.doc_id for r in quality.keep_good(documents(rows)).collect()} == kept
    assert quality.keep_good(documents([])).count() == quality.quality_report(documents([])).count() == 0


def test_quality_rejects_repetition_and_keeps_prose(documents):
    draw = random.Random(8)
    prose = " ".join(f"word{draw.randrange(900)}" for _ in range(300))
    line = " ".join(f"menu{i}" for i in range(12))
    repeated = "\n".join([line] * 2 + [" ".join(f"x{draw.randrange(900)}" for _ in range(12)), line, line])
    verdict = {r.doc_id: r.kept for r in quality.quality_report(documents([(1, prose), (2, repeated)])).collect()}
    assert verdict == {1: True, 2: False}


def test_quality_rejects_texts_that_are_half_copies(documents):
    """Half of each text is copies: of a passage, or of short lines; a good text repeats one line."""
    others = iter(f"w{i}" for i in range(1000, 9000))

    def mixed(parts, words):
        """Each part on its line, followed by so many words that are found once."""
        return "\n".join(f"{part}\n{' '.join(next(others) for _ in range(words))}" for part in parts)

    passage = " ".join(f"p{i}" for i in range(1000, 1013))
    lines = [" ".join(f"s{i}{j}00" for j in range(4)) for i in range(8)]
    rows = [(copies, mixed([passage] * copies, 13)) for copies in (2, 3, 4, 5)]
    rows += [(6, mixed(lines * 2, 4)), (7, mixed([passage] * 2, 20))]
    report = quality.quality_report(documents(rows)).collect()
    assert not any(r.base_failed for r in report)
    assert {r.doc_id for r in report if r.kept} == {7}


def test_toxicity_on_held_out_rows(spark, documents):
    """Insults are made up of known words and of stems that only labels tell."""
    draw = random.Random(9)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "am") for b in ("em", "um", "or", "et", "is")]
    rows, labels = [], []
    for doc_id in range(1500):
        text = draw.choices(words, k=draw.randrange(20, 120))
        toxic = int(draw.random() < 0.2)
        for _ in range(toxic * draw.randrange(2, 6)):
            text.insert(draw.randrange(len(text)), draw.choice(["idiot", "zorgling", "zorgma", "quibbled"]))
        rows.append((doc_id, " ".join(text)))
        labels.append((doc_id, toxic))
    rows += [(5000, None), (5001, ""), (None, "idiot")]
    label_table = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_documents(documents(rows), label_table, score_col="toxicity")
    assert "score" in scored.columns and scored.count() == len(rows)
    known = dict(labels)
    held = scored.where(toxicity.held_out(F.col("doc_id"))).collect()
    right = [(r.toxicity >= 0.3) == bool(known.get(r.doc_id)) for r in held]
    assert len(right) > 300 and sum(right) / len(right) > 0.97
    assert all(0 <= r.toxicity <= 1 for r in scored.collect())
    expected = {i for i in known if zlib.crc32(str(i).encode()) % 4 == 2}
    assert {r.doc_id for r in held} - {5000, 5001} == expected
    none = toxicity.score_documents(documents([(1, "a")]), label_table.limit(0))
    assert [r.score for r in none.collect()] == [0.0]


def test_toxicity_inside_sentences_without_blanks(spark, documents):
    """Chinese and Thai characters drawn at random, made up; toxic texts have insults further on in the run."""
    draw = random.Random(10)
    scripts = [([chr(c) for c in range(0x4E00, 0x4F00)], ["笨蛋", "王八蛋"]), ([chr(c) for c in range(0x0E01, 0x0E2F)], ["ควาย", "สารเลว"])]
    rows, toxic = [], {}
    for doc_id in range(1600):
        letters, insults = scripts[doc_id % 2]
        text = draw.choices(letters, k=draw.randrange(30, 80))
        toxic[doc_id] = int(draw.random() < 0.3)
        for _ in range(toxic[doc_id] * 2):
            text.insert(draw.randrange(10, len(text)), draw.choice(insults))
        rows.append((doc_id, "".join(text)))
    labels = spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int")
    held = toxicity.score_documents(documents(rows), labels, score_col="toxicity").where(toxicity.held_out(F.col("doc_id"))).collect()
    for script in (0, 1):
        for kind in (0, 1):
            right = [(r.toxicity >= 0.3) == bool(kind) for r in held if r.doc_id % 2 == script and toxic[r.doc_id] == kind]
            assert len(right) > 30 and sum(right) / len(right) > 0.95


def test_word_keys_of_mixed_scripts():
    column = pa.array(["idiot笨蛋 Idiot", "蛋", "", "𠀀笨蛋人人。", "é’a"])
    keys, bounds, _ = toxicity.word_keys(next(toxicity.slices(column)))
    assert np.diff(bounds).tolist() == [4, 1, 0, 6, 1] and keys[0] == keys[3]
    assert keys[2] == keys[4] and keys[1] & np.uint64(0xFFFFFFFF) == keys[6] & np.uint64(0xFFFFFFFF) != keys[6]


def test_sharding(documents, odd_rows):
    rows = odd_rows + [(100 + i, "t" * (i % 7)) for i in range(8000)]
    weights = [1.0, 2.0, 1.0, 4.0]
    found = sharding.shard_documents(documents(rows), weights).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for shard, weight in enumerate(weights):
        assert abs(len(slots[shard]) / len(rows) - weight / 8) < 0.03
    moved = sum(r.grown_shard == 4 for r in found) / len(rows)
    assert abs(moved - 1 / 9) < 0.03
    assert sharding.shard_documents(documents([]), weights).count() == 0
