"""Predicting from numbers and texts whether an emergency case is admitted to hospital."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import fever, tables
from .catalog import VITAL_SIGNS, Catalog

FEATURES = ("age_in_years", "gender", "zuweisung", "transport", "cedis", "triage", *(name for name, _ in VITAL_SIGNS))
LABEL = "admitted"
#: Boosting ends at the step after which the validation patients' loss falls by less; more steps than this never help.
BOOSTING = {"max_iter": 40, "max_depth": 3, "step_size": 0.1, "min_rows": 60}


def admission_cases(cohort: DataFrame, facts: DataFrame, catalog: Catalog, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cohort rows whose disposition is known, with their features and ``admitted``: 1 if it begins with 'Aufnahme'."""
    table = tables.encounter_table(cohort, facts, catalog, ["presentation", "vitals", "course"])
    cases = table.join(cohort.select(*tables.KEYS, "age_in_years", "gender"), list(tables.KEYS)).where(F.col("verbleib").isNotNull())
    return cases.select(*tables.KEYS, *features, F.col("verbleib").startswith("Aufnahme").cast("int").alias(LABEL))


def split_patients(cases: DataFrame, test_ratio: float = 0.30, validation_ratio: float = 0.14, seed: int = 42) -> DataFrame:
    """Add ``part``: 'train', 'validation' or 'test', the same for all cases of a patient."""
    return fever.split_rows(cases, ["patient_num"], test_ratio, seed, validation_ratio)


def train_admission_model(split: DataFrame, path: str, features: Sequence[str] = FEATURES, seed: int = 42) -> DataFrame:
    """Fit on the 'train' part, let 'validation' end the boosting, persist at ``path`` and score all cases."""
    rows = split.where("part <> 'test'").withColumn("_validation", F.col("part") == "validation")
    fever.persist_model(fever.train_classifier(rows, features, LABEL, seed, "_validation", **BOOSTING), path)
    return score_admissions(split, path)


def score_admissions(cases: DataFrame, path: str) -> DataFrame:
    """Probability of admission by the model persisted at ``path``, to nine digits."""
    scored = fever.score_rows(fever.restore_model(path), cases)
    kept = [c for c in (*tables.KEYS, "part", LABEL) if c in cases.columns]
    return scored.select(*kept, F.round("probability", 9).alias("probability"))
