"""Withdrawals and late facts against extracts built anew."""

import datetime as dt
import tempfile
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from warehouse_rows import fact, warehouse

from wardflow.operators import cohort as C
from wardflow.plans import extract, updates
from wardflow.plans.study import criteria
from wardflow.sources.warehouse import Warehouse, read_warehouse


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def contents(tables) -> dict[str, Counter]:
    return {name: Counter(map(str, df.collect())) for name, df in tables.items()}


def published(spark, target, crit) -> dict[str, Counter]:
    return contents(extract.read_study_extract(spark, target, crit.start, crit.end))


def written(spark, wh: Warehouse) -> Warehouse:
    """The same warehouse from files, as extracts fingerprint them."""
    folder = new_folder()
    for name, df in wh.by_name().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return read_warehouse(spark, folder)


DAY = dt.datetime(2024, 1, 15, 10)
LATE = dt.datetime(2024, 6, 1)


def late_facts_warehouse(spark) -> Warehouse:
    """Cases that late facts add (2), change (3), leave alone (1) and remove (4: its billing id is listed)."""
    codes = ("ICD10GM:I10.01", "CEDIS:003")
    facts = [fact(e, e + 100, c) for e in (1, 3, 4) for c in codes]
    facts += [fact(2, 102, codes[0]), fact(2, 102, codes[1], imported=LATE)]
    facts += [fact(3, 103, "LOINC:8867-4", nval=Decimal(80)), fact(3, 103, "LOINC:8867-4", nval=Decimal(95), imported=LATE), fact(3, 203, codes[0], imported=LATE)]
    facts += [fact(4, 104, "CLINI:Fallkennzeichen", tval="B4", imported=LATE), fact(5, 105, codes[0], imported=LATE)]
    visits = [(e, DAY, DAY + dt.timedelta(hours=4)) for e in range(1, 6)]
    patients = [(p, dt.datetime(1980, 1, 1), "W") for p in (101, 102, 103, 104, 105, 203)]
    consent = [("CLINI", "O", "BIL", "B4", None)]
    return warehouse(spark, facts, patients, visits, [(101, "P101", "CLINI")], (), consent)


def test_late_facts_add_change_and_remove_cases(spark):
    wh, target = written(spark, late_facts_warehouse(spark)), new_folder()
    crit = C.CohortCriteria("2024-01-01", "2024-12-31", "CLINI")
    extract.refresh_study_extract(spark, wh, crit, target, "2024-03-01")
    rows = {r.table_name: tuple(r[1:]) for r in updates.update_study_extract(spark, wh, crit, target, "2024-07-01").collect()}
    assert published(spark, target, crit) == contents(extract.extract_tables(wh, crit))
    assert rows["temp_joindata"] == (3, 4, 2, 1)  # case 2 and the second patient of 3 came, 4 went
    assert rows["temp_encounter_data"] == (3, 4, 3, 2) and rows["temp_sample"] == (1, 1, 1, 1)
    added, removed = updates.read_changes(spark, target, crit.start, crit.end)["temp_joindata"]
    assert sorted((r.encounter_num, r.patient_num) for r in added.collect()) == [(2, 102), (3, 203)]
    assert [r.encounter_num for r in removed.collect()] == [4]
    again = updates.update_study_extract(spark, wh, crit, target, "2024-07-01").collect()
    assert all((r.rows_added, r.rows_removed) == (0, 0) and r.rows_before == r.rows_after for r in again)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_updates_equal_a_rerun_and_survive_a_stop(spark, tables, request, monkeypatch):
    wh, target = read_warehouse(spark, request.getfixturevalue(tables)), new_folder()
    crit = criteria(wh)
    extract.refresh_study_extract(spark, wh, crit, target, "2023-07-01", ["vitals", "course"])
    before = published(spark, target, crit)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(extract, "_publish", stop)
        updates.update_study_extract(spark, wh, crit, target, "2024-02-01")
    assert published(spark, target, crit) == before  # readers see nothing of a stopped update
    rows = updates.update_study_extract(spark, wh, crit, target, "2024-02-01").collect()
    after = published(spark, target, crit)
    early = wh.with_facts(extract.facts_up_to(wh.facts, "2024-02-01"))
    assert after == contents(extract.extract_tables(early, crit, ["vitals", "course"]))
    for name, *counts in rows:
        more, less = (after[name] - before[name]).total(), (before[name] - after[name]).total()
        assert counts == [before[name].total(), after[name].total(), more, less], name
    # Withdrawals go on from an updated extract.
    assert wh.facts.where(F.col("import_date") > "2024-02-01").count() > 0
    updates.apply_withdrawals(spark, replace(early, consent=wh.consent), crit, target)
    assert published(spark, target, crit) == after
