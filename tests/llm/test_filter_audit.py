"""The filter audit against applying the filters one after the other; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from shoplane.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(rows, labels) -> Counter:
    """Rows ``(doc_id, text, lang)`` filtered in all orders."""
    least = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    found = {}
    for n, (doc_id, text, lang) in enumerate(rows):
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and least[text] < doc_id,
        }
        marks = [m for m in labels if m[0] == doc_id and doc_id is not None]
        found.setdefault(lang or "", []).append(
            (n, {f for f in fails if fails[f]}, any(m[1] == 1 for m in marks), any(m[2] == 1 for m in marks))
        )
    out, shapley = [], Counter()
    for part, docs in found.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(gone)
                out.append((
                    part, "".join(order), step, len(left), len(gone), sum(f in d[1] for d in docs) - len(gone),
                    sum(d[1] == {f} for d in docs), sum(d[2] for d in gone), sum(d[3] for d in gone),
                ))
    return Counter((*row, shapley[row[0], row[1][row[2] - 1]]) for row in out)


@pytest.fixture(scope="module")
def corpus(odd_rows):
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        size = draw.choice([5, 199, 200, 260])
        pool = [f"w{i}" for i in range(draw.choice([60, 100, 400]))]
        words = draw.sample(pool, min(size, len(pool))) + draw.choices(pool, k=max(0, size - len(pool)))
        if draw.random() < 0.3:
            words = [w.upper() for w in words]
        texts.append(" ".join(words) + draw.choice(["", "", " #", " |"]))
    rows = [(100 + i, draw.choice(texts), draw.choice(["en", "de", None, ""])) for i in range(300)]
    rows += [(*row, "xx") for row in odd_rows] + [(101, rows[0][1], "fr"), (None, rows[0][1], "fr")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(90, 300)] + [(150, 1, 1), (None, 1, 1)]
    return rows, labels


def test_audit_equals_filtering_in_every_order(spark, corpus):
    rows, labels = corpus
    docs = spark.createDataFrame(
        [(*row, "n", 0, True) for row in rows],
        "doc_id long, text string, lang string, digest string, fails int, good boolean",
    )
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marks)
    assert Counter(map(tuple, found.collect())) == _plain(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(docs, marks.limit(0)).where("good_lost + toxic_lost > 0").count() == 0
