"""The written study extract: eight tables from one cohort, atomic publication, resumption."""

import tempfile

import pytest

from wardflow.plans import extract
from wardflow.plans.study import criteria
from wardflow.sources.warehouse import read_warehouse


def test_extract_writes_eight_tables_equal_to_lazy_tables(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    crit = criteria(wh)
    counts = {r.table_name: r.row_count for r in extract.write_study_extract(spark, wh, crit, target).collect()}
    assert list(counts) == list(extract.EXTRACT_TABLES)
    assert counts["temp_sample"] == 1
    written = extract.read_study_extract(spark, target)
    lazy = extract.extract_tables(wh, crit)
    for name in extract.EXTRACT_TABLES:
        assert sorted(map(tuple, written[name].collect())) == sorted(map(tuple, lazy[name].collect())), name
    cohort = {r.encounter_num for r in written["temp_joindata"].collect()}
    for name in ("temp_encounter_data", "temp_diagnoses", "temp_icd", "temp_fall", "temp_fab", "temp_ops"):
        assert {r.encounter_num for r in written[name].select("encounter_num").collect()} <= cohort


def test_features_select_encounter_blocks(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    built = extract.extract_tables(wh, criteria(wh), features=["vitals"])
    assert built["temp_encounter_data"].columns == [
        "encounter_num", "patient_num", "atemfrequenz", "saettigung", "blutdruck_sys",
        "herzfrequenz", "kerntemperatur", "schmerzskala",
    ]


def test_windows_lie_side_by_side_and_the_last_publication_counts(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    windows = [("2023-01-01", "2023-12-31"), ("2022-01-01", "2022-12-31")]
    counts = {w: dict(map(tuple, extract.write_study_extract(spark, wh, criteria(wh, *w), target).collect())) for w in windows}
    for window in windows:
        written = extract.read_study_extract(spark, target, *window)
        assert {name: df.count() for name, df in written.items()} == counts[window]
    assert extract.latest_complete_run(spark, target) == extract.latest_complete_run(spark, target, *windows[1])
    # An older run that was stopped and is finished now becomes the current one.
    key = extract._run_key(criteria(wh, *windows[0]), None, "", extract.source_state(wh))
    old = f"{target}/run-20000101T000000000000-{key}"
    extract.extract_tables(wh, criteria(wh, *windows[0]))["temp_fab"].write.parquet(f"{old}/temp_fab")
    extract.write_study_extract(spark, wh, criteria(wh, *windows[0]), target)
    assert extract.latest_complete_run(spark, target, *windows[0]) == old
    with pytest.raises(FileNotFoundError):
        extract.read_study_extract(spark, target, "2021-01-01", "2021-12-31")


def test_changed_facts_start_a_new_run(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts"
    wh.facts.write.parquet(path)
    before = extract.source_state(wh.with_facts(spark.read.parquet(path)))
    assert before == extract.source_state(wh.with_facts(spark.read.parquet(path)))
    wh.facts.limit(1).write.mode("append").parquet(path)
    assert before != extract.source_state(wh.with_facts(spark.read.parquet(path)))
