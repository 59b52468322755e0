"""Curated facts from increments, fact versions in time, diagnoses from a stream, and patient groups."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from warehouse_rows import MID_JANUARY, fact, warehouse

from wardflow.operators.patients import linked_patients
from wardflow.plans.extract import facts_up_to
from wardflow.streaming import diagnoses, history

DAY = dt.timedelta(days=1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_versions_follow_each_other(spark):
    version = lambda value, imported: fact(1, 7, "LOINC:8867-4", nval=value and Decimal(value), imported=imported)
    facts = [version(80, MID_JANUARY), version(80, MID_JANUARY), version(95, MID_JANUARY + DAY), version(None, MID_JANUARY + DAY), version(95, MID_JANUARY + 3 * DAY)]
    undated = fact(1, 7, "LOINC:8867-4", nval=Decimal(70))[:-1] + (None,)
    found = history.fact_history(warehouse(spark, [*facts, undated], [], []).facts).select("nval_num", "valid_from", "valid_to")
    days = [None, MID_JANUARY, MID_JANUARY + DAY, MID_JANUARY + 3 * DAY, None]
    assert sorted(map(tuple, found.collect()), key=lambda r: str(r[1] or "")) == list(zip([70, 80, 95, 95], days, days[1:]))


def test_patients_are_grouped_along_chains(spark):
    draw, expected = random.Random(10), {}
    facts, names = [fact(1, p, "CEDIS:003") for p in range(1000, 1400)], []  # one encounter with 400 patients
    facts += [fact(100 + k, p, "CEDIS:003") for k in range(60) for p in (2000 + k, 2001 + k)]  # a chain of encounters
    names += [(1399, "Ab", "CLINI"), (2060, "Ab", "HIVE"), (2060, "ab", "HIVE"), (3000, "ab ", "CLINI"), (3001, "x", "CLINI"), (3001, "x", "CLINI")]
    draw.shuffle(facts)
    patients = [(3001, None, None), (4000, None, None)]
    found = linked_patients(warehouse(spark, facts, patients, [], names)).collect()
    expected = {p: (1000, 461, 61) for p in (*range(1000, 1400), *range(2000, 2061))} | {p: (p, 1, 0) for p in (3000, 3001, 4000)}
    assert {r.patient_num: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
