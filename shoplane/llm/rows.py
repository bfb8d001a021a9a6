"""Rows told apart by a number of their own, whatever ids they have."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` is called so in any letter case."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, row_col: str, folder: str, *, stored: bool = False) -> DataFrame:
    """``docs`` with a unique number for each row in ``row_col``.

    Numbers made anew for every read could differ, so rows are written to
    ``folder`` with theirs. ``stored`` says that ``docs`` are the rows of files
    as they were written: then a row's file and place in it are its number, and
    nothing is written.
    """
    if stored:
        try:
            placed = docs.select("*", F.col("_metadata.file_path").alias(f"{row_col}_file"), F.col("_metadata.row_index").alias(row_col))
        except AnalysisException:  # the rows don't come from files
            return numbered(docs, row_col, folder)
        # One row per file, which are no more than Spark's driver lists to read them.
        files = placed.select(f"{row_col}_file").distinct().withColumn(
            f"{row_col}_n", F.row_number().over(Window.orderBy(f"{row_col}_file")).cast("long")
        )
        number = F.shiftleft(f"{row_col}_n", 40) + F.col(row_col)
        return placed.join(F.broadcast(files), f"{row_col}_file").withColumn(row_col, number).select(*docs.columns, row_col)
    docs.withColumn(row_col, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
