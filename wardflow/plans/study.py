"""Study jobs: cohort, funnel and study tables for one admission window.

Each job takes a session and the location of the warehouse tables and returns a lazy DataFrame,
so callers decide whether to show, write or count it. The default window is the calendar year
2023; every job accepts ``start``/``end`` (dates mean midnight, both bounds inclusive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import selectors
from ..session import scratch_path, stage_table
from ..sources.warehouse import Warehouse, read_warehouse, registry_of
from . import admission, controls, funnels, release, reports, tables
from .catalog import Catalog

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2023-12-31"


def criteria(wh: Warehouse, start: C.DateLike = DEFAULT_START, end: C.DateLike = DEFAULT_END, registry: str | None = None) -> C.CohortCriteria:
    """The study definition for a window; the registry's code is read from the data unless given."""
    return C.CohortCriteria(start=start, end=end, registry=registry_of(wh, registry))


def study_cohort_for(wh: Warehouse, crit: C.CohortCriteria) -> DataFrame:
    """The study cohort of a warehouse for the given criteria."""
    return C.study_cohort_of(C.flag_cohort(wh, crit))


# -- jobs over a warehouse location ----------------------------------------------------------------


def cohort_base(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Visits of the window with facts and a known patient, with age, sex, times, billing admission."""
    return C.cohort_base(read_warehouse(spark, location), start, end)


def case_identifiers(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Every patient, encounter and billing pseudonym of each base case of the window."""
    wh = read_warehouse(spark, location)
    return C.case_identifiers(wh, C.cohort_base(wh, start, end), registry_of(wh, registry))


def consent_exclusions(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Cases of the window that consent decisions remove, with the matched id levels."""
    wh = read_warehouse(spark, location)
    crit = criteria(wh, start, end, registry)
    ids = C.case_identifiers(wh, C.cohort_base(wh, start, end), crit.registry)
    return C.consent_exclusions_of(C.consent_matches(ids, wh.consent, crit))


def study_cohort(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Base cases minus consent, minor, diagnosis, complaint and code-set exclusions."""
    wh = read_warehouse(spark, location)
    return study_cohort_for(wh, criteria(wh, start, end, registry))


def ordered_encounters(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """The case list of the study cohort in ascending order of ``encounter_num``."""
    cases = study_cohort(spark, location, start, end, registry).select(
        "age_in_years",
        F.col("gender").alias("geschlecht"),
        F.col("admission_date").alias("aufnahme_ts"),
        F.col("discharge_date").alias("entlassung_ts"),
        "patient_num",
        "encounter_num",
    )
    return tables.order_encounters(cases)


def attrition_funnel(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """One row of case counts after each cohort step."""
    wh = read_warehouse(spark, location)
    crit = criteria(wh, start, end, registry)
    return C.attrition_funnel(C.flag_cohort(wh, crit), crit.registry)


def _cohort_and_facts(spark: SparkSession, location: str, start, end, registry) -> tuple[DataFrame, DataFrame, Catalog]:
    """The study cohort, written once below the session's checkpoint folder, the facts and the catalogue.

    The cohort feeds every study table; writing it once cuts its lineage, so a lost executor
    recomputes from the checkpoint and the table's plan is optimised over a plain scan instead of
    the whole cohort derivation (which, combined with a 68-column pivot, took the optimiser
    seconds).
    """
    wh = read_warehouse(spark, location)
    crit = criteria(wh, start, end, registry)
    return stage_table(spark, study_cohort_for(wh, crit), "study-cohort"), wh.facts, Catalog(crit.registry)


def encounter_table(
    spark: SparkSession,
    location: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    features: Sequence[str] | None = None,
    registry=None,
) -> DataFrame:
    """The wide encounter table of the study cohort with the chosen column blocks."""
    cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
    return tables.encounter_table(cohort, facts, catalog, features)


def _block_job(block: str):
    def job(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
        cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
        return tables.encounter_block(cohort, facts, block, catalog)

    job.__name__ = f"encounter_{block}"
    job.__doc__ = f"Encounter table block '{block}' of the study cohort, keyed by encounter and patient."
    return job


encounter_demographics = _block_job("demographics")
encounter_presentation = _block_job("presentation")
encounter_vitals = _block_job("vitals")
encounter_neurology = _block_job("neurology")
encounter_infection_control = _block_job("infection_control")
encounter_diagnostics = _block_job("diagnostics")
encounter_course = _block_job("course")


def emergency_diagnoses(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Emergency diagnoses of the study cohort with leading flag and qualifier."""
    cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
    return tables.emergency_diagnoses(cohort, facts, catalog)


def billing_diagnoses(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Billing diagnoses of the study cohort."""
    cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
    return tables.billing_diagnoses(cohort, facts)


def billing_cases(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Billed cases of the study cohort with their billing data."""
    cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
    return tables.billing_cases(cohort, facts, catalog)


def department_stays(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Hospital department stays of billed study cases."""
    cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
    return tables.department_stays(cohort, facts)


def billing_procedures(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Billed procedures of the study cohort."""
    cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
    return tables.billing_procedures(cohort, facts)


# -- reports over the study tables -------------------------------------------------------------------


def _report(build_table, summarize, doc: str, name: str):
    def job(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
        cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
        return summarize(build_table(cohort, facts, catalog))

    job.__name__ = name
    job.__doc__ = doc
    return job


def _block(*blocks: str):
    return lambda cohort, facts, catalog: tables.encounter_table(cohort, facts, catalog, list(blocks))


department_stay_durations = _report(
    lambda c, f, cat: tables.department_stays(c, f),
    reports.department_stay_durations,
    "Length and intensive-care share of department stays of billed study cases, per department.",
    "department_stay_durations",
)
time_to_physician = _report(
    _block("demographics", "presentation", "course"),
    reports.time_to_physician,
    "Minutes from admission to first physician contact per triage system and level.",
    "time_to_physician",
)
disposition_counts = _report(
    _block("course"), reports.disposition_counts, "Study cases per disposition label.", "disposition_counts"
)
test_utilization = _report(
    _block("diagnostics"),
    reports.test_utilization,
    "How often each diagnostic test was done, not done or not documented in the study cohort.",
    "test_utilization",
)
pathogen_prevalence = _report(
    _block("infection_control"),
    reports.pathogen_prevalence,
    "Isolation and resistant-pathogen statuses of the study cohort.",
    "pathogen_prevalence",
)
icu_ventilation_summary = _report(
    lambda c, f, cat: tables.billing_cases(c, f, cat),
    reports.icu_ventilation_summary,
    "Intensive-care days and ventilation hours of billed study cases per admission month.",
    "icu_ventilation_summary",
)
gcs_mismatch = _report(
    _block("neurology"),
    reports.gcs_mismatch,
    "Study cases whose coma-scale total disagrees with the sum of its items.",
    "gcs_mismatch",
)
cohort_patients = _report(
    lambda c, f, cat: c, reports.cohort_patients, "One row per study-cohort patient.", "cohort_patients"
)
age_band_counts = _report(
    _block("demographics"), reports.age_band_counts, "Age-band and sex distribution of the study cohort.", "age_band_counts"
)
vital_sign_summary = _report(
    _block("vitals"), reports.vital_sign_summary, "Summary statistics of each vital sign in the study cohort.", "vital_sign_summary"
)
triage_distribution = _report(
    _block("presentation"), reports.triage_distribution, "Distribution of triage system and level.", "triage_distribution"
)
complaint_distribution = _report(
    _block("presentation"),
    reports.complaint_distribution,
    "Frequency of presenting-complaint codes in the study cohort.",
    "complaint_distribution",
)
diagnosis_frequency = _report(
    lambda c, f, cat: tables.emergency_diagnoses(c, f, cat),
    reports.diagnosis_frequency,
    "The twenty most frequent emergency diagnoses of the study cohort.",
    "diagnosis_frequency",
)
billing_diagnosis_frequency = _report(
    lambda c, f, cat: tables.billing_diagnoses(c, f),
    reports.billing_diagnosis_frequency,
    "The twenty most frequent billing diagnoses of the study cohort.",
    "billing_diagnosis_frequency",
)
procedure_frequency = _report(
    lambda c, f, cat: tables.billing_procedures(c, f),
    reports.procedure_frequency,
    "Frequency of billed procedure codes with first and last dates.",
    "procedure_frequency",
)
disclosure_risk = _report(
    _block("demographics"),
    reports.disclosure_risk,
    "Combinations of age band, sex and short postcode shared by fewer than five study patients.",
    "disclosure_risk",
)


def patient_funnel_windows(spark: SparkSession, location: str, first="2021-01-01", last="2024-12-01", path: str | None = None, registry=None) -> DataFrame:
    """Write the funnel's monthly summary (default: to a fresh folder below the checkpoint folder) and estimate cases
    and patients after each cohort step for every run of months between those of ``first`` and ``last``."""
    wh, path = read_warehouse(spark, location), path or scratch_path(spark, "funnel-summary")
    end = spark.range(1).select(F.add_months(F.lit(last).cast("date"), 1).cast("timestamp_ntz") - F.expr("interval 1 microsecond")).first()[0]
    funnels.funnel_summary(C.flag_cohort(wh, criteria(wh, first, end, registry))).write.parquet(path)
    return funnels.read_funnel_windows(spark, path, first, last)


def safe_release(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, least: int = 5, target: str | None = None, registry=None) -> DataFrame:
    """Size up all levels of age, postcode and sex, and write the encounter table at the finest safe one to ``target``
    (default: a fresh folder below the checkpoint folder). If no level is safe, nothing is written."""
    cohort, facts, catalog = _cohort_and_facts(spark, location, start, end, registry)
    places = tables.encounter_table(cohort, facts, catalog, ["demographics"]).select("encounter_num", "patient_num", "plz_kurz")
    levels = release.level_sizes(cohort.join(places, ["encounter_num", "patient_num"]), least)
    for level in levels:
        if level["released"]:
            table = tables.encounter_table(cohort, facts, catalog)
            release.generalised(table, cohort, level).write.parquet(target or scratch_path(spark, "released-encounters"))
    return spark.createDataFrame(levels, f"{release.SCHEMA}, n_combinations bigint, min_patients bigint, released boolean")


def code_set_usage(spark: SparkSession, location: str, registry=None) -> DataFrame:
    """What each code of the study definition selects in the whole fact table, to check the definition against it."""
    wh = read_warehouse(spark, location)
    crit = criteria(wh, registry=registry)
    sets = ("diagnosis_prefixes", "complaint_prefixes", "listed_complaints", "listed_diagnoses")
    rows = [(name, prefix) for name in sets for prefix in getattr(crit, name)]
    return selectors.code_set_usage(wh.facts, spark.createDataFrame(rows, "code_set string, prefix string"))


def admission_model(spark: SparkSession, location: str, start="2021-01-01", end="2024-12-31", features: Sequence[str] = admission.FEATURES, path: str | None = None, seed: int = 42, registry=None) -> DataFrame:
    """Learn to predict admission from the window's cases that pass the consent and age steps, persist the model
    (default: to a fresh folder below the checkpoint folder) and score all cases with it."""
    wh = read_warehouse(spark, location)
    crit = criteria(wh, start, end, registry)
    adults = stage_table(spark, C.flag_cohort(wh, crit).where("passes_age").select(*C.BASE_COLUMNS), "adult-cases")
    cases = admission.admission_cases(adults, wh.facts, Catalog(crit.registry), features)
    split = stage_table(spark, admission.split_patients(cases, seed=seed), "admission-cases")
    return admission.train_admission_model(split, path or scratch_path(spark, "admission-model"), features, seed)


def matched_controls(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, most: int = 3, registry=None) -> DataFrame:
    """Up to ``most`` comparable emergency cases for each study case, from patients outside the study who pass its
    consent and age steps."""
    wh = read_warehouse(spark, location)
    flagged = stage_table(spark, C.flag_cohort(wh, criteria(wh, start, end, registry)).where("passes_age"), "adult-cases")
    cases = C.study_cohort_of(flagged)
    return controls.matched_controls(cases, flagged.join(cases.select("patient_num").distinct(), "patient_num", "left_anti"), most)
