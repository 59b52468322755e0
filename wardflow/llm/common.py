"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The corpus table ``name`` below ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder ``TOKENIZER_DIR`` names).

    The file is read once where the job is built and travels with the tasks, so executors need no
    copy. A vocabulary is a few megabytes whatever the corpus.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_kept: dict = {}


def kept_by_worker(make, *about):
    """``make(*about)``, kept for later tasks of the same Python worker.

    Workers outlive the stages of a job. Each keeps only the value that it was asked for last, so that the word caches
    of different operators do not add up in its memory. The last value goes before the next one is made.
    """
    key = (make, *about)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*about)
    return _kept[key]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from (NULL ids: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``.

    A group may hold most of the rows, so no task numbers a whole group: rows are dealt by a hash of
    ``order`` into slices, each slice is numbered by itself, and the sizes of a group's earlier slices
    (one small row per slice) are added. ``df`` is read twice; pass a written table.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(group, "_slice").count().select(
        group, "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    return (
        sliced.join(offsets, [group, "_slice"])
        .withColumn(name, (within - 1 + F.col("_before")).cast("long"))
        .drop("_slice", "_before")
    )
