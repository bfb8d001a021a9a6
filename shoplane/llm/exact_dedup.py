"""Exact duplicates through content-defined chunk recipes, in DataFrame operations only.

A text without its white space is cut where its content says so (after a
sentence's end, beyond a least length). A chunk's 64-bit hash is its identifier
once no other chunk with another SHA-256 has it. Documents are then compared by
their ordered lists of identifiers: texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.rows import free_name, numbered
from shoplane.session import run_dir

#: Blank, tab, line feed, vertical tab, form feed and carriage return don't count.
WHITE_SPACE = r"[ \t-\r]+"
#: Chunks end after a full stop, an exclamation or a question mark, with 1,024 to 16,384 characters.
CHUNK = r"(?s).{1023,16383}?[.!?]|.{1,16384}"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def recipes(docs: DataFrame, ids: list[str], text_col: str = "text") -> DataFrame:
    """Per row: ``ids``, ``code_points`` of the text, ``text_sha256`` of it without white space, and the chunks'
    ``hashes`` and ``digests`` in order."""
    plain = docs.select(
        *ids, F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("code_points"),
        without_white_space(F.col(text_col)).alias("plain"),
    )
    chunked = plain.select(
        *ids, "code_points", F.sha2("plain", 256).alias("text_sha256"),
        F.transform(
            F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)),
            lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest")),
        ).alias("chunks"),
    )
    return chunked.select(
        *ids, "code_points", "text_sha256", F.col("chunks.hash").alias("hashes"), F.col("chunks.digest").alias("digests")
    )


def _grouped(docs: DataFrame, ids: list[str], text_col: str) -> DataFrame:
    """Per row: ``ids``, those of its group's best row (``best``), ``group_size`` and ``text_sha256``.

    The best row has the most code points, then the smallest ids in their order; a missing id comes last.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact_dedup")
    recipes(docs, ids, text_col).write.parquet(folder)
    rows = spark.read.parquet(folder)

    # Identifiers that stand for two different chunks; their documents are compared by digests.
    chunks = rows.select(F.explode(F.arrays_zip("hashes", "digests")).alias("chunk")).select("chunk.*")
    doubtful = chunks.groupBy("hashes").agg(
        F.min("digests").alias("least"), F.max("digests").alias("most")
    ).where("least <> most").select("hashes")
    affected = rows.select("text_sha256", F.explode("hashes").alias("hashes")).join(doubtful, "hashes", "left_semi")
    affected = affected.select("text_sha256").distinct().withColumn("doubtful", F.lit(True))
    rows = rows.join(affected, "text_sha256", "left").select(
        *ids, "code_points", "text_sha256", "hashes",
        F.when(F.col("doubtful"), F.col("digests")).alias("digests"),
    )

    ranks = [F.bitwise_not(F.col(name)).alias(f"rank_{name}") for name in ids]
    best = F.max(F.struct("code_points", *ranks, F.struct(*ids).alias("ids")))["ids"]
    key = ["hashes", "digests"]
    groups = rows.groupBy(*key).agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    same = F.col("r.hashes").eqNullSafe(F.col("g.hashes")) & F.col("r.digests").eqNullSafe(F.col("g.digests"))
    return rows.alias("r").join(groups.alias("g"), same).select(*(f"r.{name}" for name in ids), "best", "group_size", "text_sha256")


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    One row per row of ``docs``: id, ``keep_id`` (the group's row with the most
    code points, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. A null text counts as
    empty. A row without an id stays only where its whole group has none. Rows
    repeated under one id are kept or dropped together.
    """
    keep_id = F.col("best")[id_col]
    return _grouped(docs, [id_col], text_col).select(
        id_col, keep_id.alias("keep_id"), "group_size", F.col(id_col).eqNullSafe(keep_id).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", stored: bool = False
) -> DataFrame:
    """``docs`` with one row for each group of texts that are equal but for white space; all columns stay.

    That is the row with the most code points, then the smallest id. Rows are told apart whatever their ids: of a row
    that is there twice one stays, and different texts stay also where they share an id or have none. A null text counts
    as empty, very long texts are compared whole, and an empty table gives an empty table. ``stored`` says that ``docs``
    are rows of files as they were written, which saves writing them once more.
    """
    row = free_name(docs, "_row")
    rows = numbered(docs, row, run_dir(docs.sparkSession, "exact_dedup_rows"), stored=stored)
    plain = rows.select(F.col(id_col).alias("id"), F.col(row).alias("row"), F.col(text_col).alias("text"))
    grouped = _grouped(plain, ["id", "row"], "text")
    dropped = grouped.where(F.col("row") != F.col("best")["row"]).select(F.col("row").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
