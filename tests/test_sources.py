"""Loading, user queries and the import-cutoff refresh: round trips against the source tables."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from compare import compare
from wardflow.plans import extract, study, warehouse_jobs
from wardflow.plans.study import criteria
from wardflow.schema import OBSERVATION_FACT, SCHEMAS, conform
from wardflow.sources import load_warehouse, read_loaded_warehouse, read_warehouse, run_query


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_load_warehouse_round_trip_and_rerun(spark, odd):
    source = read_warehouse(spark, odd)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.table_name: r for r in load_warehouse(spark, source, target).collect()}
    assert list(first) == list(SCHEMAS)
    loaded = read_loaded_warehouse(spark, target)
    for name, df in source.by_name().items():
        r = first[name]
        assert r.rows_read == df.count() == r.rows_written + r.rows_rejected
        assert loaded.by_name()[name].schema == SCHEMAS[name]
    facts = source.facts
    accepted = facts.dropna(subset=["encounter_num", "patient_num", "concept_cd", "provider_id", "modifier_cd", "instance_num"])
    assert rows(loaded.facts) == rows(accepted)
    second = {r.table_name: tuple(r) for r in load_warehouse(spark, source, target).collect()}
    assert second == {k: tuple(v) for k, v in first.items()}


def test_run_query_binds_parameters(spark, sf001):
    wh = read_warehouse(spark, sf001)
    sql = "SELECT concept_cd, count(*) AS n FROM observation_fact WHERE provider_id = :prov GROUP BY concept_cd"
    got = run_query(spark, wh, sql, {"prov": "P21"})
    reference = sql.replace(":prov", "'P21'")
    assert compare(got, sf001, reference) == []


def test_refresh_equals_extract_over_restricted_facts(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cutoff = "2023-06-01"
    counts = dict(map(tuple, extract.refresh_study_extract(spark, wh, criteria(wh), target, cutoff).collect()))
    restricted = wh.with_facts(wh.facts.filter(F.col("import_date").isNull() | (F.col("import_date") <= F.lit(cutoff).cast("timestamp_ntz"))))
    lazy = extract.extract_tables(restricted, criteria(wh))
    written = extract.read_study_extract(spark, target)
    for name in extract.EXTRACT_TABLES:
        assert counts[name] == lazy[name].count()
        assert rows(written[name]) == rows(lazy[name]), name


def test_run_query_only_reads(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    insert = f"INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT"
    for sql in (f"WITH v AS (SELECT 1 AS a) {insert} * FROM v", f"FROM visit_dimension {insert} encounter_num"):
        with pytest.raises(Exception, match="PARSE"):
            run_query(spark, wh, sql)
    assert not os.path.exists(target)
    assert run_query(spark, wh, "-- a comment first\nSELECT 1 AS a; ").collect()[0].a == 1


def test_missing_column_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="nval_num"):
        conform(read_warehouse(spark, sf0001).facts.drop("nval_num"), OBSERVATION_FACT)


def test_fact_quarantine_writes_both_tables(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    facts = read_warehouse(spark, sf0001).facts
    for _ in range(2):  # a rerun replaces both
        quarantine = warehouse_jobs.fact_quarantine(spark, sf0001, target)
        written = spark.read.parquet(target)
        clean = written.where("status = 'clean'")
        assert quarantine.count() > 0 and clean.where("reasons <> ''").count() == 0
        assert rows(written.select(*facts.columns)) == rows(facts)


def test_ordered_encounters(spark, sf0001):
    got = [r.encounter_num for r in study.ordered_encounters(spark, sf0001).collect()]
    assert got == sorted(got) and len(got) == study.study_cohort(spark, sf0001).count()
