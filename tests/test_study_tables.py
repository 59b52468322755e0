"""Study tables of small hand-worked warehouses."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from warehouse_rows import MID_JANUARY, fact, warehouse

from wardflow.operators.children import facts_of_cohort
from wardflow.plans import tables
from wardflow.plans.catalog import Catalog

CATALOG = Catalog("CLINI")
LATER = MID_JANUARY + dt.timedelta(hours=1)


def cohort(spark, *pairs):
    """Cohort rows of (encounter, patient, age)."""
    schema = "encounter_num long, patient_num long, age_in_years int, gender string, admission_date timestamp_ntz, discharge_date timestamp_ntz, p21_aufnahmedatum timestamp_ntz"
    return spark.createDataFrame([(e, p, age, "W", MID_JANUARY, LATER, None) for e, p, age in pairs], schema)


def facts(spark, *rows):
    return warehouse(spark, rows, [], []).facts


def one_row(df, *columns):
    (row,) = df.select(*columns).collect()
    return tuple(row)


def test_latest_vital_sign_wins_and_a_missing_value_stays_missing(spark):
    pulse = lambda value, start: fact(1, 7, "LOINC:8867-4", nval=value, start=start)
    rows = facts(spark, pulse(Decimal(80), MID_JANUARY), pulse(Decimal(95), LATER), fact(1, 7, "LOINC:9279-1", nval=Decimal(12)), fact(1, 7, "LOINC:9279-1", start=LATER), fact(2, 8, "LOINC:8480-6", nval=Decimal(120)))
    table = tables.encounter_table(cohort(spark, (1, 7, 40)), rows, CATALOG, ["vitals"])
    assert one_row(table, "herzfrequenz", "atemfrequenz", "blutdruck_sys") == (95, None, None)


def test_codes_become_suffixes_and_labels(spark):
    rows = facts(spark, fact(1, 7, "CEDIS:003"), fact(1, 7, "CLINI:REFERRAL:RD"), fact(1, 7, "CLINI:TRANSPORT:2"), fact(1, 7, "LOINC:34534-8"))
    table = tables.encounter_table(cohort(spark, (1, 7, 40)), rows, CATALOG)
    assert one_row(table, "cedis", "zuweisung", "transport", "altersgruppe") == ("3", "Rettungsdienst", "RTW", "40-44")


def test_two_patients_of_an_encounter_get_a_row_each(spark):
    stay = [fact(1, 7, "P21:DEP:FAB", "P21", tval="0100", start=MID_JANUARY, end=LATER)]
    two = cohort(spark, (1, 7, 40), (1, 8, 5))
    table = tables.encounter_table(two, facts(spark, fact(1, 7, "LOINC:8867-4", nval=Decimal(80))), CATALOG, ["demographics", "vitals"])
    assert sorted(map(tuple, table.select("patient_num", "altersgruppe", "herzfrequenz").collect())) == [(7, "40-44", 80), (8, "0-6", 80)]
    assert tables.department_stays(two, facts(spark, *stay)).count() == 2


def test_emergency_diagnoses_need_an_anchor(spark):
    code = lambda modifier, instance=1, concept="ICD10GM:I10.01": fact(1, 7, concept, modifier=modifier, instance=instance)
    rows = facts(spark, code("@"), code("@"), code("CLINI:DIAG:F"), code("CLINI:DIAG:G"), code("CLINI:DIAG:F", 2), code("@", 3, "ICD10GM:"), fact(2, 8, "ICD10GM:I10.01"))
    found = tables.emergency_diagnoses(cohort(spark, (1, 7, 40)), rows, CATALOG)
    assert sorted(map(tuple, found.collect())) == [(1, "", None, None), (1, "I10.01", "f", "G")]


def test_repeated_billing_diagnoses_stay_and_take_their_own_siblings(spark):
    billed = lambda concept, modifier="@", **more: fact(1, 7, concept, "P21", modifier, **more)
    rows = facts(
        spark,
        billed("ICD10GM:E11.9"), billed("ICD10GM:E11.9"), billed("ICD10GM:I10.01"),
        billed("ICD10GM:E11.9", "diagType", tval="HD"), billed("ICD10GM:I10.01", "diagType", tval="ND"),
        billed("ICD10GM:I10.01", "sdFrom", tval="ICD10GM:E11.9"), billed("ICD10GM:I10.01", "certainty", tval="G"),
        billed("ICD10GM:E11.9", "certainty", tval="V"), billed("ICD10GM:E11.9", "certainty", tval="Z", start=LATER),
    )
    found = tables.billing_diagnoses(cohort(spark, (1, 7, 40)), rows)
    columns = ["icd_code", "diagnoseart", "zugehörige_hd", "icd_diagnosesicherheit", "sekundär_diagnosesicherheit"]
    assert sorted(map(tuple, found.select(*columns).collect())) == [("E11.9", "HD", None, "Z", None)] * 2 + [("I10.01", "ND", "E11.9", "G", "G")]


def test_procedures_take_the_date_of_the_instance_and_the_side_of_the_code(spark):
    billed = lambda concept, modifier="@", **more: fact(1, 7, concept, "P21", modifier, **more)
    rows = facts(
        spark,
        billed("OPS:5-820.00"), billed("OPS:8-930"), billed("OPS:5-820.00", "localisation", tval="R"),
        billed("OPS:8-930", "cdVersion", nval=Decimal(2023), start=LATER), billed("OPS:1-632", instance=2),
    )
    found = tables.billing_procedures(cohort(spark, (1, 7, 40)), rows).select("ops_code", "ops_datum", "ops_version", "ops_lokalisation")
    assert sorted(map(tuple, found.collect())) == [("1-632", MID_JANUARY, None, None), ("5-820.00", LATER, 2023, "R"), ("8-930", LATER, 2023, None)]


def test_a_dominant_encounter_is_spread_and_keeps_its_winner(spark):
    """Nine tenths of the facts belong to one encounter that lasts for months."""
    feed = spark.range(20_000).select(
        F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).cast("long").alias("encounter_num"),
        (F.lit(MID_JANUARY) + F.make_dt_interval(hours=(F.col("id") % 3000).cast("int"))).cast("timestamp_ntz").alias("start_date"),
        F.col("id").cast("decimal(18,5)").alias("nval_num"),
    )
    blank = facts(spark)
    feed = blank.unionByName(feed.select("*", F.lit("LOINC:8867-4").alias("concept_cd"), F.lit("@").alias("provider_id"), F.lit("@").alias("modifier_cd")), allowMissingColumns=True)
    keep = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for key, value in zip(keep, ("-1", "false")):
            spark.conf.set(key, value)
        cases = cohort(spark, (1, 7, 40), (20, 8, 50))
        joined = facts_of_cohort(feed, cases, F.lit(True))
        sizes = [r["count"] for r in joined.where("encounter_num = 1").groupBy(F.spark_partition_id()).count().collect()]
        table = tables.encounter_table(cases, feed, CATALOG, ["vitals"]).select("encounter_num", "herzfrequenz").collect()
    finally:
        for key, value in keep.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 18_000 and len(sizes) > 4 and max(sizes) < 9_000
    assert sorted(map(tuple, table)) == [(1, 17_999), (20, 20)]


def test_even_a_small_cohort_is_not_broadcast_with_its_parts(spark):
    """The keys are many times the cohort's rows, which Spark's estimate of their size leaves out."""
    joined = facts_of_cohort(facts(spark, fact(1, 7, "CEDIS:003"), fact(2, 8, "CEDIS:003")), cohort(spark, (1, 7, 40)), F.lit(True))
    assert [r.encounter_num for r in joined.collect()] == [1]
    assert "BroadcastExchange" not in joined._jdf.queryExecution().executedPlan().toString()
