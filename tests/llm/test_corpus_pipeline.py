"""The corpus pipeline stage by stage; all texts are made up."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, _row string, toxicity int, toxicity_features int, row long, id string"


def _prose(draw: random.Random) -> str:
    return " ".join(f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}w{draw.randrange(9000)}" for _ in range(90))


@pytest.fixture(scope="module")
def source(spark, odd_rows):
    draw = random.Random(1)
    rows = [(i, _prose(draw)) for i in range(100, 400)]
    toxic = [(i, f"{_prose(draw).split(' ', 6)[6]} you idiot you worthless moron ugly") for i in range(400, 520)]  # as long
    near = [(600, rows[0][1] + " end"), (50, rows[1][1] + " end")]
    copies = [(700, rows[2][1].replace(" ", "  ")), (701, rows[3][1]), rows[4], (None, _prose(draw)), (None, _prose(draw))]
    folder = tempfile.mkdtemp(prefix="corpus-")
    everything = [*rows, *toxic, *near, *copies, *odd_rows, (800, "menu home shop " * 60)]
    spark.createDataFrame([(*r, "en", "a", 1, 2, 3, "b") for r in everything], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in rows] + [(i, 0, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_drops_its_documents(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    gone = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{source}/stage{n}")
        docs = spark.read.parquet(f"{source}/stage{n}")
        after = [(r.doc_id or 0, r.text or "") for r in docs.collect()]
        left = before.copy()
        for row in after:
            left.remove(row)
        gone.append([doc_id for doc_id, _ in left])
    toxic, poor, exact, near = gone
    assert set(range(400, 520)) <= set(toxic) and not set(toxic) & set(range(100, 400))
    assert 800 in poor and not set(poor) & set(range(100, 400))
    assert sorted(exact) == [102, 104, 701]  # of equal texts the longest stays, of a repeated row one
    assert sorted(near) == [101, 600]
    assert docs.where("doc_id is null").count() == 2


def test_stages_take_rows_that_no_file_holds_and_empty_tables(spark, source):
    table = spark.createDataFrame([(1, "a b", *"ee", 1, 2, 3, "b"), (2, "ab", *"ee", 1, 2, 3, "b")], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), source).count() == 0, name
    assert corpus_pipeline.drop_copies(spark, table, source).count() == 1
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality rules", "exact duplicates", "near duplicates", "packing"]
