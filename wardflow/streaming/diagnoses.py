"""Coded diagnoses, assembled continuously from facts that arrive separately, often months apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import code_suffix
from ..plans.catalog import ANCHOR, fact_columns
from . import curation
from .feeds import fact_stream

KEYS = ("encounter_num", "provider_id", "instance_num", "concept_cd")


def assembled(facts: DataFrame) -> DataFrame:
    """One row per encounter, provider, instance and code with what its diagnosis facts say so far.

    Works on a table and on a stream, where Spark keeps the rows as state. Every value is a maximum or a set, so
    neither order nor repeats matter, and no watermark drops late facts.
    """
    concept, modifier, _ = fact_columns()
    greatest = lambda kind, name: F.max(F.when(modifier == kind, F.col("tval_char"))).alias(name)
    return facts.where(concept.startswith("ICD10GM:")).groupBy(*KEYS).agg(
        F.bool_or(modifier == ANCHOR).alias("anchored"),
        F.array_sort(F.collect_set(F.when(modifier != ANCHOR, modifier))).alias("modifiers"),
        greatest("diagType", "diagnosis_type"),
        greatest("certainty", "certainty"),
        greatest("localisation", "localisation"),
        F.max("import_date").alias("last_import"),
    )


def diagnoses_of(rows: DataFrame) -> DataFrame:
    """The diagnoses among assembled rows: those whose anchor fact has arrived."""
    return rows.where("anchored").select(
        "encounter_num", "provider_id", "instance_num", code_suffix("concept_cd", len("ICD10GM:") + 1).alias("icd_code"),
        "modifiers", "diagnosis_type", "certainty", "localisation", "last_import",
    )


def diagnoses_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 8):
    """Keep the diagnoses in ``table`` current from fact files arriving in ``source``.

    The state of every group lies in the checkpoint. Each micro-batch writes the groups that it changed, as they
    are then, in a segment named by the batch; a batch that runs again after a stop writes the same segment.
    """
    rows = assembled(fact_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/segments/batch=s{batch_id:012d}")

    query = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_diagnoses(spark: SparkSession, table: str) -> DataFrame:
    """The diagnoses that the stream has completed so far: of each group the row written last."""
    segments = sorted(curation.merged_batches(spark, table))
    if not segments:
        return diagnoses_of(assembled(curation.read_curated(spark, table)))
    rows = spark.read.option("basePath", f"{table}/segments").parquet(*[f"{table}/segments/batch={b}" for b in segments])
    state = [c for c in rows.columns if c not in (*KEYS, "batch")]
    last = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*state), "batch").alias("last"))
    return diagnoses_of(last.select(*KEYS, "last.*"))
