from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) rows, with columns whose names operators use too."""

    def build(rows):
        extra = ("n", "x", "y", 1, 0.5)
        schema = "doc_id long, text string, lang string, bucket string, keys string, part int, score double"
        return spark.createDataFrame([(*row, *extra) for row in rows], schema)

    return build


#: Made up for the tests: null, empty, blank, very long and repeated texts, and rows without an id.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "word " * 60_000), (6, "x" * 300_000), (7, "same text"),
    (7, "same text"), (8, "Same  text"), (None, "no id"), (None, None), (9, "É ß 日本 😀 \x1c\x85 a<|endoftext|>b"),
]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD_ROWS
