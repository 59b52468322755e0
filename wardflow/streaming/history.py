"""The history of each fact: all its versions, each with the period in which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cohort import DateLike, as_timestamp
from ..schema import FACT_COLUMNS
from .curation import IDENTITY, VERSION_ORDER

#: Columns of a version besides its identity and import date.
VALUES = VERSION_ORDER[1:]


def fact_history(facts: DataFrame) -> DataFrame:
    """One row per fact identity and import date, with ``valid_from`` (that date) and ``valid_to``, the next
    version's date, NULL for the current version.

    A NULL import date is the oldest version. If several facts share identity and date, the greatest ``end_date``
    wins, then the greatest ``nval_num``, ``tval_char`` and ``units_cd``, NULLs lowest. Exact repeats change
    nothing. An identity has few versions, so one encounter with many facts is spread over its identities.
    """
    versions = facts.groupBy(*IDENTITY, "import_date").agg(F.max(F.struct(*VALUES)).alias("v"))
    following = F.lead("import_date").over(Window.partitionBy(*IDENTITY).orderBy(F.col("import_date").asc_nulls_first()))
    return versions.select(*IDENTITY, *[F.col(f"v.{c}").alias(c) for c in VALUES], F.col("import_date").alias("valid_from"), following.alias("valid_to"))


def write_history(facts: DataFrame, table: str) -> DataFrame:
    """Write the history of ``facts`` to ``table`` and read it back. Current versions lie in a folder of their own
    (``current=true``), so reading today's facts skips all older ones."""
    history = fact_history(facts)
    history.withColumn("current", F.col("valid_to").isNull()).write.mode("errorifexists").partitionBy("current").parquet(table)
    return read_history(facts.sparkSession, table)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("current")


def facts_as_of(spark: SparkSession, table: str, when: DateLike | None = None) -> DataFrame:
    """The curated facts as they were at ``when`` (default: as they are now), from a written history."""
    history = spark.read.parquet(table)
    if when is None:
        chosen = history.where("current = 'true'")
    else:
        at, begins, ends = as_timestamp(when), F.col("valid_from"), F.col("valid_to")
        chosen = history.where((begins.isNull() | (begins <= at)) & (ends.isNull() | (ends > at)))
    return chosen.withColumnRenamed("valid_from", "import_date").select(*FACT_COLUMNS)
