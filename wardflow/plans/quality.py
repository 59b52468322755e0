"""Whole-warehouse profiling and data-quality jobs.

These read the full tables (no window) and are the tools a data team uses to write selectors,
size refresh windows and find feeds that skew per-encounter jobs. Every one is a grouped
aggregation with map-side partial combine, so a key that holds a large share of the facts (the
interface test encounter, say) is reduced on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalars import hours_between, minutes_between, month_start
from ..operators.cohort import billing_admission_selector, case_pairs, known_cases
from ..operators.skew import tasks_for
from ..schema import FACT_COLUMNS
from ..sources.warehouse import Warehouse
from .catalog import VITAL_SIGNS, fact_columns

TEMPERATURE = "LOINC:8329-5"
CELSIUS_UNITS = ("Cel", "C", "Celsius")  # unit spellings accepted as degrees Celsius, exactly


def latest_fact_per_concept(facts: DataFrame) -> DataFrame:
    """One winning fact per (encounter, concept, modifier, provider): latest start, then greatest
    instance, numeric value and text; with the group's row count."""
    order = F.struct(
        F.col("start_date").alias("s"),
        F.col("instance_num").alias("i"),
        F.col("nval_num").alias("n"),
        F.col("tval_char").alias("t"),
        F.col("units_cd").alias("u"),
    )
    keys = ["encounter_num", "concept_cd", "modifier_cd", "provider_id"]
    return facts.groupBy(*keys).agg(F.max(order).alias("w"), F.count(F.lit(1)).alias("n_facts")).select(
        *keys,
        F.col("w.s").alias("start_date"),
        F.col("w.i").alias("instance_num"),
        F.col("w.n").alias("nval_num"),
        F.col("w.t").alias("tval_char"),
        F.col("w.u").alias("units_cd"),
        "n_facts",
    )


def distinct_facts(facts: DataFrame) -> DataFrame:
    """Each distinct fact row (all columns, NULL equal to NULL) with its number of copies."""
    return facts.repartition(tasks_for(facts), *FACT_COLUMNS).groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def encounters_with_two_patients(facts: DataFrame) -> DataFrame:
    """Encounters whose facts name two or more patients, with the rows of the minority patients."""
    per_pair = facts.groupBy("encounter_num", "patient_num").agg(F.count(F.lit(1)).alias("n"))
    # Majority patient: most rows, ties to the smaller patient number.
    major = F.max(F.struct(F.col("n").alias("n"), (-F.col("patient_num")).alias("neg_p")))
    return (
        per_pair.groupBy("encounter_num")
        .agg(
            F.count(F.lit(1)).alias("n_patients"),
            F.array_sort(F.collect_list("patient_num")).alias("patient_nums"),
            F.sum("n").alias("n_facts"),
            major.alias("major"),
        )
        .filter(F.col("n_patients") >= 2)
        .select(
            "encounter_num",
            "n_patients",
            "patient_nums",
            F.col("n_facts").cast("bigint").alias("n_facts"),
            (F.col("n_facts") - F.col("major.n")).cast("bigint").alias("n_facts_minor"),
        )
    )


def temperature_unit_report(facts: DataFrame) -> DataFrame:
    """Body-temperature facts per unit spelling, and whether the fever training set accepts it."""
    return (
        facts.filter(F.col("concept_cd") == TEMPERATURE)
        .groupBy("units_cd")
        .agg(
            F.count(F.lit(1)).alias("n_facts"),
            F.count_if(F.col("nval_num").isNull()).alias("n_null_value"),
            F.min("nval_num").alias("min_value"),
            F.max("nval_num").alias("max_value"),
        )
        .withColumn("accepted", F.coalesce(F.col("units_cd").isin(*CELSIUS_UNITS), F.lit(False)))
    )


def concept_usage(facts: DataFrame) -> DataFrame:
    """Catalogue of codes in use per provider and modifier."""
    return facts.groupBy("concept_cd", "provider_id", "modifier_cd").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("encounter_num").alias("n_encounters"),
        F.count("nval_num").alias("n_numeric"),
        F.count("tval_char").alias("n_text"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


def late_facts(facts: DataFrame) -> DataFrame:
    """How late facts arrive after their event, per provider and import month."""
    lag = F.floor(F.timestamp_diff("MICROSECOND", "start_date", "import_date") / F.lit(86_400_000_000)).cast("bigint")
    return (
        facts.filter(F.col("start_date").isNotNull() & F.col("import_date").isNotNull())
        .withColumn("lag_days", lag)
        .groupBy("provider_id", month_start("import_date").alias("import_month"))
        .agg(
            F.count(F.lit(1)).alias("n_facts"),
            F.count_if(F.col("lag_days") > 7).alias("n_late_7"),
            F.count_if(F.col("lag_days") > 30).alias("n_late_30"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def heaviest_encounters(wh: Warehouse, limit: int = 20) -> DataFrame:
    """The encounters with the most fact rows (a top-k report), with share and visit check."""
    per_encounter = wh.facts.groupBy("encounter_num").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("concept_cd").alias("n_concepts"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    total = per_encounter.agg(F.sum("n_facts")).scalar()
    order = [F.desc("n_facts"), F.asc("encounter_num")]
    top = per_encounter.orderBy(*order).limit(limit)
    visits = wh.visits.select("encounter_num", F.lit(True).alias("in_visits")).distinct()
    return (
        top.join(visits, "encounter_num", "left")
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select(
            "rank",
            "encounter_num",
            "n_facts",
            (F.col("n_facts").cast("double") / total.cast("double")).alias("share"),
            "n_concepts",
            "first_start",
            "last_start",
            F.coalesce(F.col("in_visits"), F.lit(False)).alias("in_visits"),
        )
    )


def arrivals_by_hour(visits: DataFrame) -> DataFrame:
    """Visits per ISO weekday and hour of arrival, open visits and mean stay in hours."""
    start = F.col("start_date")
    iso_weekday = ((F.dayofweek(start) + 5) % 7 + 1).cast("int")
    return (
        visits.filter(start.isNotNull())
        .groupBy(iso_weekday.alias("weekday"), F.hour(start).cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_visits"),
            F.count_if(F.col("end_date").isNull()).alias("n_open"),
            F.avg(hours_between("start_date", "end_date")).alias("mean_stay_hours"),
        )
    )


def frequent_attenders(wh: Warehouse, limit: int = 100) -> DataFrame:
    """The patients with the most visits over the whole period (a top-k report)."""
    per_patient = (
        known_cases(wh)
        .groupBy("patient_num")
        .agg(
            F.count_distinct("encounter_num").alias("n_visits"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
        )
    )
    order = [F.desc("n_visits"), F.asc("patient_num")]
    return (
        per_patient.orderBy(*order)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "patient_num", "n_visits", "first_admission", "last_admission")
    )


def case_counts_by_month(wh: Warehouse) -> DataFrame:
    """Cases, billed cases and patients per month of admission, before any filter."""
    cases = known_cases(wh).withColumn("month", month_start("admission_date"))
    billed = wh.facts.filter(billing_admission_selector()).select("encounter_num").distinct()
    billed = billed.withColumn("billed", F.lit(True))
    return (
        cases.join(billed, "encounter_num", "left")
        .groupBy("month")
        .agg(
            F.count_distinct("encounter_num").alias("n_cases"),
            F.count_distinct(F.when(F.col("billed"), F.col("encounter_num"))).alias("n_billed"),
            F.count_distinct("patient_num").alias("n_patients"),
        )
    )


def approx_case_counts(wh: Warehouse) -> DataFrame:
    """Approximate distinct cases, patients and concepts per admission month, for dashboards.

    Facts are reduced to distinct ids before the join, and each month keeps one small sketch per count.
    """
    visits = wh.visits.select("encounter_num", month_start("start_date").alias("month"))
    ids = wh.facts.select("encounter_num", "patient_num", "concept_cd").distinct()
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)).cast("double")
    return (
        ids.join(visits, "encounter_num")
        .groupBy("month")
        .agg(
            distinct("encounter_num").alias("approx_cases"),
            distinct("patient_num").alias("approx_patients"),
            distinct("concept_cd").alias("approx_concepts"),
        )
    )


#: Accuracy of the approximate percentiles (1/accuracy is the relative rank error).
QUANTILE_ACCURACY = 10_000


def length_of_stay_quantiles(visits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of length of stay in minutes per month."""
    stay = minutes_between("start_date", "end_date")
    q = F.percentile_approx(stay, [0.5, 0.9, 0.99], accuracy)
    return (
        visits.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .groupBy(month_start("start_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_visits"), q.alias("q"))
        .select(
            "month",
            "n_visits",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def vital_sign_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each vital-sign code, for plausibility limits."""
    codes = [code for _, code in VITAL_SIGNS]
    value = F.col("nval_num").cast("double")
    q = F.percentile_approx(value, [0.05, 0.5, 0.95], accuracy)
    return (
        facts.filter(
            F.col("concept_cd").isin(*codes) & (F.col("modifier_cd") == "@") & F.col("nval_num").isNotNull()
        )
        .groupBy("concept_cd")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "concept_cd",
            "n_values",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )


def known_identifiers(wh: Warehouse, registry: str) -> DataFrame:
    """Every identifier known to the warehouse, per level: distinct (level, ide)."""
    concept, _, _ = fact_columns()
    pat = wh.patient_map.select(F.lit("PAT").alias("level"), F.col("patient_ide").alias("ide"))
    enc = wh.encounter_map.select(F.lit("ENC").alias("level"), F.col("encounter_ide").alias("ide"))
    bil = wh.facts.filter(concept.startswith(f"{registry}:Fall") & F.col("tval_char").isNotNull()).select(
        F.lit("BIL").alias("level"), F.col("tval_char").alias("ide")
    )
    return pat.unionByName(enc).unionByName(bil).filter(F.col("ide").isNotNull()).distinct()


def consent_list_audit(wh: Warehouse, registry: str) -> DataFrame:
    """Consent entries that are malformed or match no identifier, with how often each occurs."""
    entries = wh.consent.groupBy("study_id", "optinout", "pat_ref", "pat_psn", "create_date").agg(
        F.count(F.lit(1)).alias("n_copies")
    )
    ids = known_identifiers(wh, registry)
    same = ids.select(F.col("level").alias("pat_ref"), F.col("ide").alias("pat_psn"), F.lit(True).alias("own_level"))
    other = (
        ids.groupBy(F.col("ide").alias("pat_psn"))
        .agg(F.collect_set("level").alias("id_levels"))
    )
    audited = entries.join(same, ["pat_ref", "pat_psn"], "left").join(other, "pat_psn", "left")
    bad_value = (
        ~F.coalesce(F.col("pat_ref").isin("PAT", "ENC", "BIL"), F.lit(False))
        | ~F.coalesce(F.col("optinout").isin("O", "I"), F.lit(False))
        | F.col("study_id").isNull()
    )
    no_match = F.col("own_level").isNull()
    elsewhere = F.coalesce(
        F.exists("id_levels", lambda lv: F.coalesce(lv != F.col("pat_ref"), F.lit(True))), F.lit(False)
    )
    other_level = no_match & elsewhere
    issues = F.concat_ws(
        ",",
        F.when(bad_value, F.lit("bad_value")),
        F.when(no_match, F.lit("no_match")),
        F.when(other_level, F.lit("other_level")),
    )
    return (
        audited.withColumn("issues", issues)
        .filter(F.col("issues") != "")
        .select("study_id", "optinout", "pat_ref", "pat_psn", "create_date", "issues", "n_copies")
    )


def unmapped_cases(ids: DataFrame, base: DataFrame) -> DataFrame:
    """Cases lacking a patient or encounter pseudonym, whose consent cannot be fully checked."""
    per_case = ids.groupBy("encounter_num").agg(
        F.bool_or(F.col("level") == "PAT").alias("has_pat"),
        F.bool_or(F.col("level") == "ENC").alias("has_enc"),
        F.bool_or(F.col("level") == "BIL").alias("has_bil"),
    )
    cases = base.select("encounter_num").distinct().join(per_case, "encounter_num", "left")
    has_pat = F.coalesce(F.col("has_pat"), F.lit(False))
    has_enc = F.coalesce(F.col("has_enc"), F.lit(False))
    missing = F.concat_ws(",", F.when(~has_enc, F.lit("ENC")), F.when(~has_pat, F.lit("PAT")))
    return cases.filter(~has_pat | ~has_enc).select(
        "encounter_num",
        missing.alias("missing"),
        F.coalesce(F.col("has_bil"), F.lit(False)).alias("has_billing_id"),
    )


#: Copies of one distinct row generated by a single task before the work is spread out.
COPIES_PER_CHUNK = 100_000


def expand_copies(rows: DataFrame, count: str, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """One output row per copy (``copy`` = 1..count) of each input row.

    Copies are first cut into chunks, which are dealt out over all tasks, so a row repeated millions
    of times does not make one task emit all of its copies.
    """
    last = F.floor((F.col(count) - 1) / chunk).cast("bigint")
    chunks = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    dealt = chunks.repartition("chunk", *[c for c in rows.columns if c != count])
    first = F.col("chunk") * chunk
    copies = F.sequence(first + 1, F.least(F.col(count), first + chunk).cast("bigint"))
    return dealt.withColumn("copy", F.explode(copies)).drop("chunk")


def checked_facts(wh: Warehouse) -> DataFrame:
    """Every fact row with ``reasons``: the failed checks among no_visit, no_patient, no_start and
    repeat (of n equal rows, n - 1 are repeats), joined by ','; ``''`` for a clean row.

    Equal rows are first collapsed with a count, the dimension checks run once per case, and the copies are
    expanded again at the end. Distinct rows meet the cases that fail a check by hash, so no task sorts them.
    """
    distinct = distinct_facts(wh.facts)
    visits = wh.visits.select("encounter_num").distinct().withColumn("has_visit", F.lit(True))
    patients = wh.patients.select("patient_num").distinct().withColumn("has_patient", F.lit(True))
    cases = case_pairs(wh.facts).join(visits, "encounter_num", "left").join(patients, "patient_num", "left")
    failing = cases.where("has_visit IS NULL OR has_patient IS NULL").select(
        F.col("encounter_num").alias("e"),
        F.col("patient_num").alias("p"),
        F.col("has_visit").isNull().alias("no_visit"),
        F.col("has_patient").isNull().alias("no_patient"),
    )
    same_case = F.col("encounter_num").eqNullSafe(F.col("e")) & F.col("patient_num").eqNullSafe(F.col("p"))
    checked = distinct.join(failing.hint("shuffle_hash"), same_case, "left").drop("e", "p")
    expanded = expand_copies(checked, "n_copies")
    reasons = F.concat_ws(
        ",",
        F.when(F.col("no_visit"), F.lit("no_visit")),
        F.when(F.col("no_patient"), F.lit("no_patient")),
        F.when(F.col("start_date").isNull(), F.lit("no_start")),
        F.when(F.col("copy") > 1, F.lit("repeat")),
    )
    return expanded.select(*FACT_COLUMNS, reasons.alias("reasons"))


def fact_quarantine(wh: Warehouse) -> DataFrame:
    """Fact rows the extract cannot use, with the reasons."""
    return checked_facts(wh).filter(F.col("reasons") != "")


def clean_facts(wh: Warehouse) -> DataFrame:
    """Fact rows that pass every check: each distinct usable row exactly once."""
    return checked_facts(wh).filter(F.col("reasons") == "").select(*FACT_COLUMNS)


def write_fact_split(wh: Warehouse, target: str) -> DataFrame:
    """Write clean and quarantined facts in one pass, as ``<target>/status=clean`` and
    ``<target>/status=quarantine``; a rerun replaces both. Returns the quarantine table."""
    spark = wh.facts.sparkSession
    checked = checked_facts(wh).withColumn(
        "status", F.when(F.col("reasons") == "", F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("overwrite").partitionBy("status").parquet(target)
    written = spark.read.schema(T.StructType([*checked.schema.fields])).parquet(target)
    return written.where("status = 'quarantine'").drop("status")
