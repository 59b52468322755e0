"""Plan checks: one fact scan for the whole encounter table, pushed filters, no Python UDFs."""

import re
import tempfile

from wardflow.operators import skew
from wardflow.operators.cohort import flag_cohort, known_cases
from wardflow.operators.selectors import concept_tree_counts
from wardflow.plans import extract, quality, study, tables, updates
from wardflow.plans.catalog import Catalog
from wardflow.plans.study import criteria, study_cohort_for
from wardflow.sources.warehouse import read_warehouse, registry_of


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_encounter_table_reads_facts_once_with_pushed_filters(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cohort"
    study_cohort_for(wh, criteria(wh)).write.parquet(path)
    wide = tables.encounter_table(spark.read.parquet(path), wh.facts, Catalog(registry_of(wh)))
    physical = plan_text(wide)
    sections = physical.split("\n\n")
    scans = [s for s in sections if "Scan parquet" in s and "observation_fact" in s]
    assert len(scans) == 1
    assert "PushedFilters: [Or(" in scans[0] and "StringStartsWith(concept_cd" in scans[0]
    assert "import_date" not in scans[0].split("ReadSchema:")[1]
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert "CartesianProduct" not in physical and "BroadcastNestedLoopJoin" not in physical


def test_no_python_udf_in_reports(spark, sf0001):
    for job in (study.time_to_physician, study.pathogen_prevalence, study.diagnosis_frequency):
        physical = plan_text(job(spark, sf0001))
        assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical


def fact_scans(df) -> int:
    """Times that the plan reads the fact table; reused exchanges count once."""
    return sum("Scan parquet" in s and "observation_fact" in s for s in plan_text(df).split("\n\n"))


def test_cohort_reads_facts_twice_and_child_tables_once(spark, sf0001):
    assert fact_scans(study.study_cohort(spark, sf0001)) == 2
    assert fact_scans(study.attrition_funnel(spark, sf0001)) == 2
    for job in (study.emergency_diagnoses, study.billing_diagnoses, study.department_stays, study.billing_procedures, study.billing_cases):
        assert fact_scans(job(spark, sf0001)) == 1, job.__name__


def test_visits_and_patients_are_shuffled_even_if_their_files_are_small(spark, sf0001):
    """Only keys from the consent list may be broadcast: all cases of a warehouse would fill the driver."""
    wh = read_warehouse(spark, sf0001)
    assert "BroadcastExchange" not in plan_text(known_cases(wh))
    broadcast = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(.*?)\]", plan_text(flag_cohort(wh, criteria(wh))))
    names = {re.sub(r"#\d+L?", "", columns) for columns in broadcast}
    assert {"ide"} <= names <= {"ide", "encounter_num, listed_case", "patient_num, listed_patient"}


def test_study_tables_broadcast_no_cases(spark, sf0001):
    """Four tables of a window are written at once, so broadcasts of all its cases would add up in the driver."""
    wh = read_warehouse(spark, sf0001)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/flagged"
    flag_cohort(wh, criteria(wh)).write.parquet(path)
    for name, table in extract.build_tables(spark.read.parquet(path), wh.facts, Catalog(registry_of(wh)), None).items():
        assert "BroadcastExchange" not in plan_text(table), name


def test_updates_broadcast_nothing_but_ids_of_the_consent_list(spark, sf0001, monkeypatch):
    """These ids, and the cases and patients that they stand for, are few; cases with late facts may be many."""
    wh, target, plans = read_warehouse(spark, sf0001), tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    crit, stage = criteria(wh), extract._stage
    extract.refresh_study_extract(spark, wh, crit, target, "2023-07-01", ["vitals"])
    monkeypatch.setattr(extract, "_stage", lambda spark, df, path: plans.append(plan_text(df)) or stage(spark, df, path))
    updates.update_study_extract(spark, wh, crit, target, "2024-02-01")
    broadcast = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(.*?)\]", "\n".join(plans))
    names = {re.sub(r"#\d+L?", "", columns) for columns in broadcast}
    assert {"ide"} <= names <= {"ide", "encounter_num, listed_case", "patient_num, listed_patient"}


def dealt_to(df) -> set[int]:
    """The numbers of tasks that the plan deals rows to by their number instead of their bytes."""
    return {int(n) for n in re.findall(r"hashpartitioning\([^\n]*, (\d+)\), REPARTITION_BY_NUM", plan_text(df))}


def test_tree_counts_deal_facts_to_as_many_tasks_as_their_number_needs(spark, sf0001, monkeypatch):
    facts = read_warehouse(spark, sf0001).facts
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    assert dealt_to(concept_tree_counts(facts)) == {facts.count() // 100 + 1}


def test_checked_facts_are_dealt_by_their_number_and_not_sorted_for_lookups(spark, sf0001, monkeypatch):
    wh = read_warehouse(spark, sf0001)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    checked = quality.checked_facts(wh)
    assert dealt_to(checked) == {wh.facts.count() // 100 + 1}
    sorts = [s for s in plan_text(checked).split("\n\n") if re.match(r"\(\d+\) Sort\b", s)]
    assert not any("tval_char" in s for s in sorts)
