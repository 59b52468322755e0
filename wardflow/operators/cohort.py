"""Cohort selection: base cases of an admission window, identifiers, consent and clinical filters.

The pipeline is a chain of immutable DataFrames instead of a mutated working table:

1. :func:`cohort_base` - distinct (encounter, patient) pairs of the facts whose visit starts in the
   window and whose patient is known, with age, sex, visit times and billing admission date.
2. :func:`case_identifiers` - every patient, encounter and billing pseudonym of those cases.
3. :func:`consent_matches` / :func:`consent_exclusions` - ids listed by a consent rule.
4. :func:`flag_cohort` - one pass computing every exclusion flag, so the study cohort and the
   attrition funnel come from the same flagged rows.

All joins are equi-joins on keys; the fact table is reduced (distinct pairs, per-encounter flags)
with map-side partial aggregation before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import age_in_years
from ..plans.catalog import ANCHOR, BILLING, EMERGENCY, fact_columns
from ..sources.warehouse import Warehouse
from .skew import shuffled


# Presenting complaints (CEDIS codes) and diagnoses (ICD-10-GM) that define the study population.
LISTED_COMPLAINTS = tuple(
    f"CEDIS:{code}"
    for code in (
        "003", "004", "005", "006", "007", "008", "054", "107", "151",
        "251", "257", "352", "403", "404", "504", "651", "866", "999",
    )
)
LISTED_DIAGNOSES = ("ICD10GM:I10.01", "ICD10GM:I10.91", "ICD10GM:I11.01", "ICD10GM:I11.91", "ICD10GM:R03.0")

BASE_COLUMNS = (
    "encounter_num",
    "patient_num",
    "age_in_years",
    "gender",
    "admission_date",
    "discharge_date",
    "p21_aufnahmedatum",
)

DateLike = str | dt.date | dt.datetime


def as_timestamp(value: DateLike) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means midnight."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.to_timestamp_ntz(F.lit(text))


@dataclass(frozen=True)
class CohortCriteria:
    """Parameters of the study cohort. Defaults reproduce the registry's study definition."""

    start: DateLike
    end: DateLike
    registry: str
    consent_rules: tuple[tuple[str, str], ...] | None = None
    min_age: int | None = 18
    diagnosis_prefixes: tuple[str, ...] = ("ICD10GM:",)
    complaint_prefixes: tuple[str, ...] = ("CEDIS", "75322-8")
    listed_complaints: tuple[str, ...] = LISTED_COMPLAINTS
    listed_diagnoses: tuple[str, ...] = LISTED_DIAGNOSES
    levels: tuple[str, ...] = field(default=("PAT", "ENC", "BIL"))

    def rules(self) -> tuple[tuple[str, str], ...]:
        """(study_id, optinout) pairs that exclude: an opt-out of the registry, a CERT opt-in."""
        if self.consent_rules is not None:
            return self.consent_rules
        return ((self.registry, "O"), ("CERT", "I"))


def _starts_with_any(prefixes: tuple[str, ...]) -> Column:
    concept, modifier, provider = fact_columns()
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | concept.startswith(p)
    return cond


def visits_in_window(visits: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Visits whose admission lies within [start, end]; date bounds mean midnight."""
    return visits.filter(F.col("start_date").between(as_timestamp(start), as_timestamp(end)))


def billing_admission_selector() -> Column:
    concept, modifier, provider = fact_columns()
    return concept.startswith("P21:ADMR") & (provider == BILLING)


def case_pairs(facts: DataFrame) -> DataFrame:
    """Distinct (encounter_num, patient_num) pairs named by the facts."""
    return facts.select("encounter_num", "patient_num").distinct()


def known_cases(wh: Warehouse, visits: DataFrame | None = None) -> DataFrame:
    """Fact pairs whose encounter is a visit and whose patient is known, with visit and patient data."""
    visits = wh.visits if visits is None else visits
    v = visits.select(
        "encounter_num",
        F.col("start_date").alias("admission_date"),
        F.col("end_date").alias("discharge_date"),
    )
    p = wh.patients.select("patient_num", "birth_date", F.col("sex_cd").alias("gender"))
    return case_pairs(wh.facts).join(shuffled(v), "encounter_num").join(shuffled(p), "patient_num")


def billing_admissions(facts: DataFrame) -> DataFrame:
    """Latest billing admission date per encounter (facts ``P21:ADMR%`` of provider ``P21``)."""
    return (
        facts.filter(billing_admission_selector())
        .groupBy("encounter_num")
        .agg(F.max("start_date").alias("p21_aufnahmedatum"))
    )


def cohort_base(wh: Warehouse, start: DateLike, end: DateLike) -> DataFrame:
    """Cases of the admission window: one row per fact (encounter, patient) pair with a visit in the
    window and a known patient. An encounter with two patient numbers gives two rows."""
    cases = known_cases(wh, visits_in_window(wh.visits, start, end))
    return cases.join(billing_admissions(wh.facts), "encounter_num", "left").select(
        "encounter_num",
        "patient_num",
        age_in_years("birth_date", "admission_date").alias("age_in_years"),
        "gender",
        "admission_date",
        "discharge_date",
        "p21_aufnahmedatum",
    )


def case_identifiers(wh: Warehouse, base: DataFrame, registry: str) -> DataFrame:
    """Every pseudonym of each case: ``PAT`` ids of any of its patients, ``ENC`` ids of the
    encounter, ``BIL`` billing ids from the text of ``<registry>:Fall%`` facts. Ids are kept exactly
    as stored; one row per (encounter_num, level, ide)."""
    concept, modifier, provider = fact_columns()
    encounters = base.select("encounter_num").distinct()
    pat = base.select("encounter_num", "patient_num").join(wh.patient_map, "patient_num").select(
        "encounter_num",
        F.lit("PAT").alias("level"),
        F.col("patient_ide").alias("ide"),
        F.col("patient_ide_source").alias("ide_source"),
    )
    enc = encounters.join(wh.encounter_map, "encounter_num").select(
        "encounter_num",
        F.lit("ENC").alias("level"),
        F.col("encounter_ide").alias("ide"),
        F.col("encounter_ide_source").alias("ide_source"),
    )
    bil = (
        wh.facts.filter(concept.startswith(f"{registry}:Fall") & F.col("tval_char").isNotNull())
        .select("encounter_num", F.col("tval_char").alias("ide"))
        .join(encounters, "encounter_num", "left_semi")
        .select(
            "encounter_num",
            F.lit("BIL").alias("level"),
            "ide",
            F.lit(None).cast("string").alias("ide_source"),
        )
    )
    ids = pat.unionByName(enc).unionByName(bil)
    return ids.groupBy("encounter_num", "level", "ide").agg(F.min("ide_source").alias("ide_source"))


def listed_consent_ids(consent: DataFrame, criteria: CohortCriteria) -> DataFrame:
    """Distinct (level, ide) pairs that a consent rule lists; comparison is exact."""
    rule = F.lit(False)
    for study, direction in criteria.rules():
        rule = rule | ((F.col("study_id") == study) & (F.col("optinout") == direction))
    return (
        consent.filter(rule & F.col("pat_ref").isin(*criteria.levels) & F.col("pat_psn").isNotNull())
        .select(F.col("pat_ref").alias("level"), F.col("pat_psn").alias("ide"))
        .distinct()
    )


def consent_matches(ids: DataFrame, consent: DataFrame, criteria: CohortCriteria) -> DataFrame:
    """Identifiers of cases that a consent rule lists at their own level."""
    return ids.join(listed_consent_ids(consent, criteria), ["level", "ide"], "inner")


def consent_exclusions_of(matches: DataFrame) -> DataFrame:
    """One row per excluded encounter: the matched levels ('BIL,PAT') and the number of matched ids."""
    return matches.groupBy("encounter_num").agg(
        F.array_join(F.array_sort(F.collect_set("level")), ",").alias("levels"),
        F.count(F.lit(1)).alias("n_matches"),
    )


def case_summary(facts: DataFrame, criteria: CohortCriteria) -> DataFrame:
    """One row per (encounter, patient) pair of the facts: its latest billing admission date, and whether it has
    a diagnosis, a presenting complaint and a listed code - one scan and one aggregation."""
    concept, modifier, provider = fact_columns()
    diagnosis = _starts_with_any(criteria.diagnosis_prefixes) & (provider == EMERGENCY) & (modifier == ANCHOR)
    complaint = _starts_with_any(criteria.complaint_prefixes) & (modifier == ANCHOR)
    listed = (provider == EMERGENCY) & (
        (complaint & concept.isin(*criteria.listed_complaints)) | concept.isin(*criteria.listed_diagnoses)
    )
    return facts.groupBy("encounter_num", "patient_num").agg(
        F.max(F.when(billing_admission_selector(), F.col("start_date"))).alias("p21_aufnahmedatum"),
        F.bool_or(diagnosis).alias("has_diagnosis"),
        F.bool_or(complaint).alias("has_complaint"),
        F.bool_or(listed).alias("has_listed_code"),
    )


STEP_FLAGS = ("in_window", "passes_consent", "passes_age", "passes_diagnosis", "passes_complaint", "passes_code_sets")


def consent_hits(wh: Warehouse, criteria: CohortCriteria) -> tuple[DataFrame, DataFrame]:
    """Encounters and patients with an identifier a consent rule lists at its own level.

    Returns (encounter_num, listed_case) for ``ENC`` and ``BIL`` ids of visits in the window, and
    (patient_num, listed_patient) for ``PAT`` ids. Neither needs the base cohort, so the cohort is
    derived once and only joined with these small key sets.
    """
    concept, _, _ = fact_columns()
    listed = listed_consent_ids(wh.consent, criteria)
    window = shuffled(visits_in_window(wh.visits, criteria.start, criteria.end).select("encounter_num"))

    def at(level: str) -> DataFrame:
        return listed.filter(F.col("level") == level).select("ide")

    enc = (
        window.join(wh.encounter_map, "encounter_num")
        .select("encounter_num", F.col("encounter_ide").alias("ide"))
        .join(at("ENC"), "ide", "left_semi")
    )
    bil = (
        wh.facts.filter(concept.startswith(f"{criteria.registry}:Fall") & F.col("tval_char").isNotNull())
        .select("encounter_num", F.col("tval_char").alias("ide"))
        .join(window, "encounter_num", "left_semi")
        .join(at("BIL"), "ide", "left_semi")
    )
    cases = enc.select("encounter_num").union(bil.select("encounter_num")).distinct()
    patients = (
        wh.patient_map.select("patient_num", F.col("patient_ide").alias("ide"))
        .join(at("PAT"), "ide", "left_semi")
        .select("patient_num")
        .distinct()
    )
    return cases.withColumn("listed_case", F.lit(True)), patients.withColumn("listed_patient", F.lit(True))


def flag_cohort(wh: Warehouse, criteria: CohortCriteria) -> DataFrame:
    """Base rows with cumulative pass flags for each cohort step, in order:
    consent, age (NULL ages pass), diagnosis, complaint, code sets.

    Reads the facts twice: once for the case pairs with their codes, once for billing ids. Codes and patient ids
    count for all rows of an encounter, which are as many as it has patient numbers, by a window over them: a case
    is excluded when any of its ids is listed, whichever of its patients has it.
    """
    listed_cases, listed_patients = consent_hits(wh, criteria)
    visits = visits_in_window(wh.visits, criteria.start, criteria.end)
    visits = visits.select("encounter_num", F.col("start_date").alias("admission_date"), F.col("end_date").alias("discharge_date"))
    patients = wh.patients.select("patient_num", "birth_date", F.col("sex_cd").alias("gender"), F.lit(True).alias("known"))
    rows = (
        case_summary(wh.facts, criteria)
        .join(shuffled(visits), "encounter_num")
        .join(shuffled(patients), "patient_num", "left")
        .join(listed_cases, "encounter_num", "left")
        .join(listed_patients, "patient_num", "left")
    )
    encounter = Window.partitionBy("encounter_num")
    known = F.coalesce(F.col("known"), F.lit(False))
    codes = ("p21_aufnahmedatum", "has_diagnosis", "has_complaint", "has_listed_code")
    rows = rows.withColumns({
        **{c: F.max(c).over(encounter) for c in codes},
        "patient_listed": F.max(F.coalesce(known & F.col("listed_patient"), F.lit(False))).over(encounter),
        "age_in_years": age_in_years("birth_date", "admission_date"),
    }).where(known)
    patient_listed = F.col("patient_listed")
    age = F.col("age_in_years")
    age_ok = F.lit(True) if criteria.min_age is None else (age.isNull() | (age >= criteria.min_age))
    consent_ok = F.col("listed_case").isNull() & ~patient_listed
    s2 = consent_ok & age_ok
    s3 = s2 & F.coalesce(F.col("has_diagnosis"), F.lit(False))
    s4 = s3 & F.coalesce(F.col("has_complaint"), F.lit(False))
    s5 = s4 & F.coalesce(F.col("has_listed_code"), F.lit(False))
    return rows.select(
        *BASE_COLUMNS,
        F.lit(True).alias("in_window"),
        consent_ok.alias("passes_consent"),
        s2.alias("passes_age"),
        s3.alias("passes_diagnosis"),
        s4.alias("passes_complaint"),
        s5.alias("passes_code_sets"),
    )


def study_cohort_of(flagged: DataFrame) -> DataFrame:
    """The cohort rows that pass every step."""
    return flagged.filter(F.col("passes_code_sets")).select(*BASE_COLUMNS)


def attrition_funnel(flagged: DataFrame, registry: str) -> DataFrame:
    """One row of distinct-case counts after each cumulative step, all cases and billed cases.

    Flags are first OR-ed per encounter (one shuffle on ``encounter_num``), then counted in one
    global aggregation, instead of eleven separate distinct counts.
    """
    r = registry.lower()
    per_case = flagged.groupBy("encounter_num").agg(
        *[F.bool_or(F.col(s)).alias(s) for s in STEP_FLAGS],
        F.bool_or(F.col("p21_aufnahmedatum").isNotNull()).alias("billed"),
    )
    billed = F.col("billed")
    names = (
        ("in_window", f"total_{r}_cases", "total_p21_cases"),
        ("passes_consent", f"valid_{r}_cases", "valid_p21_cases"),
        ("passes_age", f"filtered_{r}_cases_age", "filtered_p21_cases_age"),
        ("passes_diagnosis", f"filtered_{r}_cases_diagnoses", "filtered_p21_cases_diagnoses"),
        ("passes_complaint", f"filtered_{r}_cases_cedis", "filtered_p21_cases_cedis"),
        ("passes_code_sets", f"filtered_{r}_cases_cedis_icd", None),
    )
    aggs = []
    for step, all_name, billed_name in names:
        aggs.append(F.count_if(F.col(step)).cast("bigint").alias(all_name))
        if billed_name:
            aggs.append(F.count_if(F.col(step) & billed).cast("bigint").alias(billed_name))
    return per_case.agg(*aggs)
