"""Small warehouses built from rows, for hand-worked cases. All ids and values are made up."""

from __future__ import annotations

import datetime as dt

from wardflow.schema import SCHEMAS
from wardflow.sources.warehouse import Warehouse

MID_JANUARY = dt.datetime(2024, 1, 15, 10, 0)


def fact(e, p, concept, provider="@", modifier="@", instance=1, start=MID_JANUARY, end=None, nval=None, tval=None, units=None, imported=None):
    return (e, p, concept, provider, modifier, instance, start, end, nval, tval, units, imported or start)


def warehouse(spark, facts, patients, visits, patient_map=(), encounter_map=(), consent=()) -> Warehouse:
    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return Warehouse(
        facts=df("observation_fact", facts),
        patients=df("patient_dimension", patients),
        visits=df("visit_dimension", visits),
        patient_map=df("patient_mapping", patient_map),
        encounter_map=df("encounter_mapping", encounter_map),
        consent=df("optinout_patients", consent),
    )


def funnel_warehouse(spark) -> Warehouse:
    """Ten encounters, each removed by a different cohort step (or surviving)."""
    adult = dt.datetime(1980, 1, 1)
    standard = ("ICD10GM:I10.01", "CEDIS:003")
    billed = {1, 2, 4, 7, 9}
    codes = {
        1: standard, 2: standard, 3: standard + ("CLINI:Fallkennzeichen",), 4: standard, 5: standard,
        6: ("CEDIS:003",), 7: ("ICD10GM:J18.9",), 8: ("ICD10GM:J18.9", "CEDIS30:003"), 9: standard, 10: (),
    }
    facts = []
    for e, concepts in codes.items():
        p = 100 + e
        for c in concepts:
            facts.append(fact(e, p, c, tval="B3" if c == "CLINI:Fallkennzeichen" else None))
        if e in billed:
            facts.append(fact(e, p, "P21:ADMR:01", provider="P21", start=dt.datetime(2024, 1, 15)))
    patients = [(100 + e, adult, "W") for e in codes]
    patients = [(p, dt.datetime(2006, 6, 1) if p == 104 else None if p == 105 else b, s) for p, b, s in patients]
    visits = [(e, dt.datetime(2024, 1, 31, 8) if e == 9 else MID_JANUARY, MID_JANUARY + dt.timedelta(hours=4)) for e in codes]
    patient_map = [(100 + e, f"P{100 + e}", "CLINI") for e in codes]
    consent = [
        ("CLINI", "O", "PAT", "P102", None),
        ("CERT", "I", "BIL", "B3", None),
        ("CLINI", "O", "ENC", "P101", None),  # a patient id filed at encounter level excludes nobody
    ]
    return warehouse(spark, facts, patients, visits, patient_map, (), consent)
