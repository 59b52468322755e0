"""The fever classifier: split laws, quality bar, persistence and the five-row scoring demo."""

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardflow.plans import fever, warehouse_jobs
from wardflow.sources.warehouse import read_warehouse


def test_split_is_disjoint_exhaustive_and_reproducible(spark, sf001):
    facts = read_warehouse(spark, sf001).facts
    split = fever.fever_split(facts, seed=7)
    n = fever.fever_training_set(facts).count()
    parts = {r.part: r["count"] for r in split.groupBy("part").count().collect()}
    assert sum(parts.values()) == n
    share = parts["test"] / n
    assert abs(share - 0.30) <= 4 * math.sqrt(0.21 / n)
    again = fever.fever_split(facts, seed=7).repartition(5)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_train_persist_restore_and_demo(spark, sf001):
    facts = read_warehouse(spark, sf001).facts
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    scored = fever.train_fever_model(fever.fever_split(facts), path)
    rows = scored.collect()
    agree = sum(r.prediction == r.has_fever for r in rows) / len(rows)
    assert agree >= 0.99
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in rows)
    restored = fever.restore_model(path)
    demo = spark.createDataFrame([(Decimal(t),) for t in ("36", "37", "38", "39", "35")], "temperature_celsius decimal(18,5)")
    classes = [r.prediction for r in fever.score_rows(restored, demo).collect()]
    assert classes == [0, 0, 1, 1, 0]
    metrics = fever.evaluate_scores(scored).collect()[0]
    assert metrics.accuracy >= 0.99 and metrics.auc >= 0.99


def test_training_set_excludes_other_units(spark, sf001):
    facts = read_warehouse(spark, sf001).facts
    units = {r.units_cd for r in fever.temperature_facts(facts).select("units_cd").distinct().collect()}
    assert units <= {"Cel", "C", "Celsius"}
    labelled = fever.fever_training_set(facts)
    wrong = labelled.filter((F.col("temperature_celsius") >= 38) != (F.col("has_fever") == 1)).count()
    assert wrong == 0


def test_copies_of_a_fact_fall_independently(spark, sf0001):
    fact = fever.temperature_facts(read_warehouse(spark, sf0001).facts).limit(1)
    facts = read_warehouse(spark, sf0001).facts.join(fact.select("encounter_num", "start_date", "nval_num"), ["encounter_num", "start_date", "nval_num"])
    facts = facts.where("concept_cd = 'LOINC:8329-5'").limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(400)))).drop("n")
    parts = {r.part: r["count"] for r in fever.fever_split(facts).groupBy("part").count().collect()}
    assert sum(parts.values()) == 400 and 80 <= parts["test"] <= 160


def test_a_damaged_model_is_an_error_and_the_split_stays_with_the_model(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{path}/damaged")
    with pytest.raises(Exception):
        warehouse_jobs.score_temperatures(spark, sf0001, f"{path}/damaged")
    assert os.listdir(f"{path}/damaged") == []
    tested = warehouse_jobs.train_fever_model(spark, sf0001, f"{path}/model", seed=7).count()
    assert warehouse_jobs.evaluate_fever_model(spark, sf0001, f"{path}/model").collect()[0].n_rows == tested
