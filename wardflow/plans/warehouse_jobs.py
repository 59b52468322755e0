"""Jobs over a warehouse location: profiling, data quality and the fever model.

Each job takes a session and the location of the warehouse tables and returns a lazy DataFrame
(model training and loading run when called). Paths for persisted models and staged tables
default to the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import patients, selectors
from ..session import checkpoint_dir, scratch_path
from ..sources.query import run_query as _run_query
from ..sources.warehouse import load_warehouse as _load_warehouse
from ..sources import files
from ..sources.warehouse import read_warehouse, registry_of
from ..streaming import curation, history
from . import controls, extract, fever, indicators, quality, updates
from .study import DEFAULT_END, DEFAULT_START, criteria, study_cohort_for


def latest_fact_per_concept(spark: SparkSession, location: str) -> DataFrame:
    """One winning fact per encounter, concept, modifier and provider over all facts."""
    return quality.latest_fact_per_concept(read_warehouse(spark, location).facts)


def distinct_facts(spark: SparkSession, location: str) -> DataFrame:
    """Distinct fact rows with their number of copies."""
    return quality.distinct_facts(read_warehouse(spark, location).facts)


def fact_quarantine(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write clean facts and those that fail a check as two tables below ``target`` (default: a fresh
    folder below the checkpoint folder); returns the failing ones, with reasons."""
    return quality.write_fact_split(read_warehouse(spark, location), target or scratch_path(spark, "fact-split"))


def encounters_with_two_patients(spark: SparkSession, location: str) -> DataFrame:
    """Encounters whose facts name more than one patient."""
    return quality.encounters_with_two_patients(read_warehouse(spark, location).facts)


def temperature_unit_report(spark: SparkSession, location: str) -> DataFrame:
    """Body temperatures by unit spelling, and which units training accepts."""
    return quality.temperature_unit_report(read_warehouse(spark, location).facts)


def concept_usage(spark: SparkSession, location: str) -> DataFrame:
    """Codes in use per provider and modifier."""
    return quality.concept_usage(read_warehouse(spark, location).facts)


def late_facts(spark: SparkSession, location: str) -> DataFrame:
    """Arrival lag of facts per provider and import month."""
    return quality.late_facts(read_warehouse(spark, location).facts)


def heaviest_encounters(spark: SparkSession, location: str) -> DataFrame:
    """The twenty encounters with the most fact rows."""
    return quality.heaviest_encounters(read_warehouse(spark, location))


def arrivals_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Emergency arrivals by weekday and hour."""
    return quality.arrivals_by_hour(read_warehouse(spark, location).visits)


def frequent_attenders(spark: SparkSession, location: str) -> DataFrame:
    """The hundred patients with the most visits."""
    return quality.frequent_attenders(read_warehouse(spark, location))


def case_counts_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly cases, billed cases and patients before any filter."""
    return quality.case_counts_by_month(read_warehouse(spark, location))


def approx_case_counts(spark: SparkSession, location: str) -> DataFrame:
    """Approximate monthly distinct cases, patients and concepts."""
    return quality.approx_case_counts(read_warehouse(spark, location))


def length_of_stay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate length-of-stay percentiles per admission month."""
    return quality.length_of_stay_quantiles(read_warehouse(spark, location).visits)


def vital_sign_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate percentiles of each vital-sign code."""
    return quality.vital_sign_quantiles(read_warehouse(spark, location).facts)


def consent_list_audit(spark: SparkSession, location: str, registry: str | None = None) -> DataFrame:
    """Consent entries that are malformed or match no identifier."""
    wh = read_warehouse(spark, location)
    return quality.consent_list_audit(wh, registry_of(wh, registry))


def unmapped_cases(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """Cases of the window lacking a patient or encounter pseudonym."""
    wh = read_warehouse(spark, location)
    base = C.cohort_base(wh, start, end)
    return quality.unmapped_cases(C.case_identifiers(wh, base, registry_of(wh, registry)), base)


def concept_tree_counts(spark: SparkSession, location: str) -> DataFrame:
    """Codes, facts, encounters and patients under every node of the code hierarchy."""
    return selectors.concept_tree_counts(read_warehouse(spark, location).facts)


def comorbidity_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Diagnosis categories that occur together in patients, with how much more often than by chance."""
    return controls.comorbidity_pairs(read_warehouse(spark, location).facts)


def linked_patients(spark: SparkSession, location: str) -> DataFrame:
    """Groups of patient numbers that denote one person."""
    return patients.linked_patients(read_warehouse(spark, location))


def complaint_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Weekly cases per presenting complaint, with alerts for unusual weeks."""
    return indicators.complaint_alerts(read_warehouse(spark, location))


def return_visits(spark: SparkSession, location: str) -> DataFrame:
    """Visits within 72 hours of the same patient's last discharge."""
    return indicators.return_visits(read_warehouse(spark, location))


def hourly_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Patients in the department at each full hour of 2021 to 2024."""
    return indicators.hourly_occupancy(read_warehouse(spark, location).visits)


def diagnosis_agreement(spark: SparkSession, location: str, registry: str | None = None) -> DataFrame:
    """Agreement of leading emergency diagnoses with billed main diagnoses, per category."""
    wh = read_warehouse(spark, location)
    return indicators.diagnosis_agreement(wh.facts, registry_of(wh, registry))


def load_warehouse(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate the six tables and write them as typed tables (default: a fresh folder below the
    checkpoint folder); returns rows read, written and rejected per table."""
    target = target or scratch_path(spark, "warehouse")
    return _load_warehouse(spark, read_warehouse(spark, location), target)


#: A representative user query: temperature readings per unit of adult study-period visits.
EXAMPLE_QUERY = """
SELECT f.units_cd, count(*) AS n_facts, avg(f.nval_num) AS mean_value
FROM observation_fact f
JOIN visit_dimension v ON f.encounter_num = v.encounter_num
WHERE f.concept_cd = :concept AND v.start_date >= :start
GROUP BY f.units_cd
"""


def run_query(spark: SparkSession, location: str, sql: str = EXAMPLE_QUERY, params: dict | None = None) -> DataFrame:
    """Run a user's SELECT with bound parameters over the warehouse tables."""
    if params is None and sql is EXAMPLE_QUERY:
        params = {"concept": "LOINC:8329-5", "start": "2021-01-01"}
    return _run_query(spark, read_warehouse(spark, location), sql, params)


# -- fever model ---------------------------------------------------------------------------------


def fever_training_set(spark: SparkSession, location: str) -> DataFrame:
    """Labelled Celsius body temperatures."""
    return fever.fever_training_set(read_warehouse(spark, location).facts)


def fever_rate_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly share of fever readings."""
    return fever.fever_rate_by_month(read_warehouse(spark, location).facts)


def cohort_fever_training_set(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, registry=None) -> DataFrame:
    """The fever training set restricted to study-cohort encounters."""
    wh = read_warehouse(spark, location)
    return fever.cohort_fever_training_set(wh.facts, study_cohort_for(wh, criteria(wh, start, end, registry)))


def fever_split(spark: SparkSession, location: str, test_ratio: float = 0.30, seed: int = 42) -> DataFrame:
    """The training set split 70/30 into 'train' and 'test', reproducibly for the seed."""
    return fever.fever_split(read_warehouse(spark, location).facts, test_ratio, seed)


def default_model_path(spark: SparkSession, location: str) -> str:
    """Where the fever model of a warehouse is kept: below the shared checkpoint folder."""
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/models/fever-{digest}"


def train_fever_model(spark: SparkSession, location: str, path: str | None = None, seed: int = 42, test_ratio: float = 0.30) -> DataFrame:
    """Train the fever classifier on the 'train' part, persist it with the split's seed and ratio, and
    score the 'test' part."""
    path = path or default_model_path(spark, location)
    split = fever.fever_split(read_warehouse(spark, location).facts, test_ratio, seed)
    scored = fever.train_fever_model(split, path, seed=seed)
    files.write_text(spark, f"{path}/{SPLIT_FILE}", json.dumps({"seed": seed, "test_ratio": test_ratio}))
    return scored


#: Beside the stages of a persisted model: how its training rows were chosen.
SPLIT_FILE = "split.json"


def _model(spark: SparkSession, location: str, path: str | None) -> tuple[PipelineModel, dict]:
    """The persisted model and its split. Trains one only if nothing exists at the path; a damaged
    model is an error and stays as it is."""
    path = path or default_model_path(spark, location)
    if not files.exists(spark, path):
        train_fever_model(spark, location, path)
    return fever.restore_model(path), json.loads(files.read_text(spark, f"{path}/{SPLIT_FILE}") or "{}")


def score_temperatures(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Score every recorded temperature fact with the persisted fever model."""
    model, _ = _model(spark, location, path)
    return fever.score_temperatures(read_warehouse(spark, location).facts, model)


def evaluate_fever_model(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Accuracy, precision, recall and AUC of the persisted model on the held-out part."""
    model, chosen = _model(spark, location, path)
    split = fever.fever_split(read_warehouse(spark, location).facts, **chosen)
    return fever.evaluate_scores(fever.score_rows(model, split.filter(split.part == "test")))


# -- study extract -------------------------------------------------------------------------------

DEFAULT_CUTOFF = "2025-03-01"


def study_extract(
    spark: SparkSession,
    location: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    features=None,
    target: str | None = None,
    registry=None,
) -> DataFrame:
    """Write the eight study tables of the window (default: a fresh folder below the checkpoint
    folder) and return each table's row count."""
    target = target or scratch_path(spark, "study-extract")
    wh = read_warehouse(spark, location)
    return extract.write_study_extract(spark, wh, criteria(wh, start, end, registry), target, features)


def refresh_study_extract(
    spark: SparkSession,
    location: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    cutoff=DEFAULT_CUTOFF,
    features=None,
    target: str | None = None,
    registry=None,
) -> DataFrame:
    """Re-run the study extract over facts imported up to ``cutoff`` and publish it atomically."""
    target = target or scratch_path(spark, "study-extract")
    wh = read_warehouse(spark, location)
    return extract.refresh_study_extract(spark, wh, criteria(wh, start, end, registry), target, cutoff, features)


def read_study_extract(spark: SparkSession, location: str, years: Sequence[int] = (2021, 2022, 2023, 2024), target: str | None = None) -> DataFrame:
    """Publish one extract per calendar year side by side and read each window's tables back: rows and
    distinct encounters of every table."""
    target = target or scratch_path(spark, "study-extract")
    parts = []
    for year in years:
        start, end = f"{year}-01-01", f"{year}-12-31"
        study_extract(spark, location, start, end, target=target)
        for name, table in extract.read_study_extract(spark, target, start, end).items():
            cases = F.count_distinct("encounter_num") if "encounter_num" in table.columns else F.lit(None).cast("bigint")
            parts.append(table.agg(F.count("*").alias("row_count"), cases.alias("n_encounters")).select(
                F.lit(start).cast("date").alias("window_start"), F.lit(end).cast("date").alias("window_end"), F.lit(name).alias("table_name"), "row_count", "n_encounters"))
    return reduce(DataFrame.unionAll, parts)


def apply_withdrawals(spark: SparkSession, location: str, start="2021-01-01", end="2024-12-31", known="2024-01-01", target: str | None = None, registry=None) -> DataFrame:
    """Publish the study extract with the consent decisions ``known`` at a time (those without a date count), then
    take out the cases that all decisions exclude: rows of each table before and after."""
    target = target or scratch_path(spark, "study-extract")
    wh = read_warehouse(spark, location)
    crit, created = criteria(wh, start, end, registry), F.col("create_date")
    early = replace(wh, consent=wh.consent.where(created.isNull() | (created <= C.as_timestamp(known))))
    extract.write_study_extract(spark, early, crit, target)
    return updates.apply_withdrawals(spark, wh, crit, target)


def extract_increment(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END, since="2024-01-01", cutoff=DEFAULT_CUTOFF, target: str | None = None, registry=None) -> DataFrame:
    """Publish the study extract as of the import cutoff ``since``, then bring it up to ``cutoff``: rows of each
    table before and after, added and removed."""
    target = target or scratch_path(spark, "study-extract")
    wh = read_warehouse(spark, location)
    crit = criteria(wh, start, end, registry)
    extract.refresh_study_extract(spark, wh, crit, target, since)
    return updates.update_study_extract(spark, wh, crit, target, cutoff)


# -- curated facts -------------------------------------------------------------------------------


def curate_facts(spark: SparkSession, location: str, table: str | None = None, days_per_batch: int = 366) -> DataFrame:
    """Merge the fact table import day by import day into a curated table (default: a fresh folder
    below the checkpoint folder) and return the latest version of each fact identity."""
    table = table or scratch_path(spark, "curated-facts")
    return curation.curate_facts(spark, read_warehouse(spark, location).facts, table, days_per_batch)


def fact_history(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Write every version of each fact with its period (default: to a fresh folder below the checkpoint folder)
    and return them; :func:`wardflow.streaming.history.facts_as_of` reads the facts of any time from there."""
    return history.write_history(read_warehouse(spark, location).facts, table or scratch_path(spark, "fact-history"))
