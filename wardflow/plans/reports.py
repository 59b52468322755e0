"""Registry reports: distributions and summaries over the study tables.

Each report is a grouped aggregation over one study table. Totals used as denominators are
scalar subqueries over the already grouped rows (``DataFrame.scalar()``), so they reuse the
grouping's shuffle and never pull rows to the driver. Wide blocks are unpivoted with ``stack``
before grouping, so one aggregation serves every column of a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import hours_between, minutes_between, month_start
from .catalog import DIAGNOSTIC_TESTS, PATHOGEN_COLUMNS, VITAL_SIGNS


def _share(grouped: DataFrame, count_column: str = "n_cases") -> DataFrame:
    """Add ``share``: each group's count over the sum of all groups' counts."""
    total = grouped.agg(F.sum(count_column)).scalar()
    return grouped.withColumn("share", F.col(count_column).cast("double") / total.cast("double"))


def unpivot(df: DataFrame, columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Long form of ``columns``: one row per input row and column, as (name, value)."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (`{name}`, `{value}`)")


def department_stay_durations(stays: DataFrame) -> DataFrame:
    """Per department: stays, intensive-care stays, open stays and mean length in hours."""
    hours = hours_between("fab_aufnahmedatum", "fab_entlassungsdatum")
    return stays.groupBy("fab_fachabteilung").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count_if(F.col("intensivbett") == "Y").alias("n_icu"),
        F.count_if(F.col("fab_entlassungsdatum").isNull()).alias("n_open"),
        F.avg(hours).alias("mean_hours"),
    )


def time_to_physician(encounters: DataFrame) -> DataFrame:
    """Minutes from admission to first physician contact per triage system and level.

    The median is Spark's exact percentile, whose buffer holds one count per distinct wait.
    """
    wait = minutes_between("aufnahme_ts", "start_arztkontakt_ts")
    return (
        encounters.filter(F.col("aufnahme_ts").isNotNull() & F.col("start_arztkontakt_ts").isNotNull())
        .withColumn("wait", wait)
        .groupBy("triagesystem", "triage")
        .agg(
            F.count(F.lit(1)).alias("n_cases"),
            F.median("wait").cast("double").alias("median_wait"),
            F.avg("wait").alias("mean_wait"),
            F.max("wait").alias("max_wait"),
        )
    )


def disposition_counts(course: DataFrame) -> DataFrame:
    """Cases per disposition label, with how many started therapy, and their share."""
    grouped = course.groupBy("verbleib").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("start_therapie_ts").isNotNull()).alias("n_with_therapy"),
    )
    return _share(grouped)


def test_utilization(diagnostics: DataFrame) -> DataFrame:
    """Per diagnostic test: done, not done, other documented values, and missing."""
    long = unpivot(diagnostics, [name for name, _, _ in DIAGNOSTIC_TESTS], "test", "status")
    status = F.col("status")
    not_done = status.endswith(" nicht durchgefuehrt")
    done = status.endswith(" durchgefuehrt") & ~not_done
    return long.groupBy("test").agg(
        F.count_if(done).alias("n_done"),
        F.count_if(not_done).alias("n_not_done"),
        F.count_if(status.isNotNull() & ~done & ~not_done).alias("n_other"),
        F.count_if(status.isNull()).alias("n_missing"),
    )


def pathogen_prevalence(infection: DataFrame) -> DataFrame:
    """Cases per (item, value) of the isolation and pathogen columns, with share of all cases."""
    items = ["isolation_status", "isolation_grund", *[name for name, _, _ in PATHOGEN_COLUMNS]]
    total = infection.agg(F.count(F.lit(1))).scalar()
    return (
        unpivot(infection, items, "item", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("item", "value")
        .agg(F.count(F.lit(1)).alias("n_cases"))
        .withColumn("share", F.col("n_cases").cast("double") / total.cast("double"))
    )


def icu_ventilation_summary(cases: DataFrame) -> DataFrame:
    """Per month of billing admission: cases, intensive-care and ventilation figures."""
    return cases.groupBy(month_start("aufnahmedatum").alias("month")).agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("verweildauer_intensiv").isNotNull()).alias("n_icu"),
        F.count_if(F.col("beatmungsstunden") > 0).alias("n_ventilated"),
        F.coalesce(F.sum("beatmungsstunden"), F.lit(0)).cast("decimal(18,5)").alias("total_ventilation_hours"),
        F.max("verweildauer_intensiv").cast("decimal(18,5)").alias("max_icu"),
    )


def gcs_mismatch(neurology: DataFrame) -> DataFrame:
    """Cases whose recorded coma-scale total differs from the sum of its three items."""
    items = F.col("gcs_augen") + F.col("gcs_verbal") + F.col("gcs_motorisch")
    complete = F.lit(True)
    for c in ("gcs_summe", "gcs_augen", "gcs_verbal", "gcs_motorisch"):
        complete = complete & F.col(c).isNotNull()
    return (
        neurology.filter(complete)
        .withColumn("item_sum", items.cast("decimal(18,5)"))
        .filter(F.col("gcs_summe") != F.col("item_sum"))
        .select(
            "encounter_num",
            "patient_num",
            "gcs_summe",
            "item_sum",
            (F.col("gcs_summe") - F.col("item_sum")).cast("decimal(18,5)").alias("difference"),
        )
    )


def cohort_patients(cohort: DataFrame) -> DataFrame:
    """One row per cohort patient: number and span of cohort visits, age range."""
    return cohort.groupBy("patient_num").agg(
        F.count_distinct("encounter_num").alias("n_encounters"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
        F.min("age_in_years").alias("min_age"),
        F.max("age_in_years").alias("max_age"),
    )


def age_band_counts(demographics: DataFrame) -> DataFrame:
    """Cases per (age band, sex) as stored."""
    return demographics.groupBy("altersgruppe", "geschlecht").agg(F.count(F.lit(1)).alias("n_cases"))


def vital_sign_summary(vitals: DataFrame) -> DataFrame:
    """Per vital sign: present and missing values, least, greatest and mean value."""
    long = unpivot(vitals, [name for name, _ in VITAL_SIGNS], "vital", "value")
    v = F.col("value")
    return long.groupBy("vital").agg(
        F.count(v).alias("n_values"),
        F.count_if(v.isNull()).alias("n_missing"),
        F.min(v).cast("decimal(18,5)").alias("min_value"),
        F.max(v).cast("decimal(18,5)").alias("max_value"),
        F.avg(v).cast("double").alias("mean_value"),
    )


def triage_distribution(presentation: DataFrame) -> DataFrame:
    """Cases per (triage system, level) with their share."""
    return _share(presentation.groupBy("triagesystem", "triage").agg(F.count(F.lit(1)).alias("n_cases")))


def complaint_distribution(presentation: DataFrame) -> DataFrame:
    """Cases per presenting-complaint code, with complaint texts and a dense rank by frequency.

    The rank is a window over the grouped rows, one per distinct code, so its single partition is
    bounded by the code catalogue, not by the number of cases.
    """
    grouped = presentation.groupBy("cedis").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("cedis_text").isNotNull()).alias("n_with_text"),
    )
    return grouped.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("n_cases"))).cast("int"))


def _top_codes(grouped: DataFrame, code: str, limit: int) -> DataFrame:
    top = grouped.orderBy(F.desc("n_cases"), F.asc(code)).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_cases"), F.asc(code))).cast("int"))
    return ranked


def diagnosis_frequency(diagnoses: DataFrame, limit: int = 20) -> DataFrame:
    """The most frequent emergency diagnoses by number of cases (a top-k report)."""
    grouped = diagnoses.groupBy("icd_code").agg(
        F.count_distinct("encounter_num").alias("n_cases"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("diagnose_fuehrend") == "f").alias("n_leading"),
    )
    return _top_codes(grouped, "icd_code", limit).select("rank", "icd_code", "n_cases", "n_rows", "n_leading")


def billing_diagnosis_frequency(diagnoses: DataFrame, limit: int = 20) -> DataFrame:
    """The most frequent billing diagnoses by number of cases, with secondary-diagnosis rows."""
    link = F.col("zugehörige_hd")
    grouped = diagnoses.groupBy("icd_code").agg(
        F.count_distinct("encounter_num").alias("n_cases"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(link.isNotNull() & (link != "")).alias("n_secondary"),
    )
    return _top_codes(grouped, "icd_code", limit).select("rank", "icd_code", "n_cases", "n_rows", "n_secondary")


def procedure_frequency(procedures: DataFrame) -> DataFrame:
    """Per procedure code: cases, rows, first and last procedure date."""
    return procedures.groupBy("ops_code").agg(
        F.count_distinct("encounter_num").alias("n_cases"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ops_datum").alias("first_date"),
        F.max("ops_datum").alias("last_date"),
    )


def disclosure_risk(demographics: DataFrame, least: int = 5) -> DataFrame:
    """Combinations of age band, sex and short postcode that fewer than ``least`` patients share."""
    grouped = demographics.groupBy("altersgruppe", "geschlecht", "plz_kurz").agg(
        F.count_distinct("patient_num").alias("n_patients"), F.count_distinct("encounter_num").alias("n_cases")
    )
    return grouped.filter(F.col("n_patients") < least)
