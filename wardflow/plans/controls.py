"""Case-control pairs and diagnoses that occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import month_start
from ..session import stage_table
from .catalog import ANCHOR, fact_columns

ALIKE = ("gender", "age_in_years")


def matched_controls(cases: DataFrame, candidates: DataFrame, most: int = 3) -> DataFrame:
    """For each case its ``most`` nearest candidates of equal sex and age by time of admission, nearest first.

    Both tables have the columns of a cohort. NULL sexes and ages fit nothing. Ties go to the smaller encounter, then
    the smaller patient number. One candidate may serve several cases.

    Candidates alike are numbered forwards and backwards in time, so a case looks its neighbours up by their numbers
    instead of meeting all of them. The numbers are counted within months, then moved by the months before.
    """
    columns = ("encounter_num", "patient_num", *ALIKE, "admission_date")
    people = cases.select(*columns, F.lit(0).alias("offered")).union(candidates.select(*columns, F.lit(1)))
    people = stage_table(cases.sparkSession, people.dropna(subset=[*ALIKE, "admission_date"]).withColumn("month", month_start("admission_date")), "people")
    alike = Window.partitionBy(*ALIKE)
    months = people.groupBy(*ALIKE, "month").agg(F.sum("offered").alias("n"))
    months = months.select(
        *ALIKE, "month",
        (F.sum("n").over(alike.orderBy("month")) - F.col("n")).alias("earlier"),
        (F.sum("n").over(alike.orderBy(F.desc("month"))) - F.col("n")).alias("later"),
        F.sum("n").over(alike).alias("total"),
    )
    month, rows = Window.partitionBy(*ALIKE, "month"), (Window.unboundedPreceding, Window.currentRow)
    so_far = lambda *order: F.sum("offered").over(month.orderBy(*order).rowsBetween(*rows))
    placed = people.join(months, [*ALIKE, "month"]).select(
        *columns, "offered", "total",
        (F.col("earlier") + F.sum("offered").over(month.orderBy("admission_date"))).alias("by_then"),  # ties in time included
        (F.col("earlier") + so_far("admission_date", "encounter_num", "patient_num")).alias("forwards"),
        (F.col("later") + so_far(F.desc("admission_date"), "encounter_num", "patient_num")).alias("backwards"),
    )
    way = lambda name, place: F.struct(F.lit(name).alias("way"), place.cast("long").alias("place"))
    steps = range(1, most + 1)
    wanted = F.inline(F.array(*[way("on", F.col("by_then") + k) for k in steps], *[way("back", F.col("total") - F.col("by_then") + k) for k in steps]))
    asked = placed.where("offered = 0").select(*columns, wanted)
    names = ("control_encounter_num", "control_patient_num", *ALIKE, "control_admission")
    offered = placed.where("offered = 1").select(*[F.col(c).alias(n) for c, n in zip(columns, names, strict=True)], F.inline(F.array(way("on", F.col("forwards")), way("back", F.col("backwards")))))
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("admission_date"), F.col("control_admission")))
    nearest = Window.partitionBy("encounter_num", "patient_num").orderBy(apart, "control_encounter_num", "control_patient_num")
    found = asked.join(offered, [*ALIKE, "way", "place"]).withColumn("position", F.row_number().over(nearest))
    return found.where(F.col("position") <= most).select("encounter_num", "patient_num", "position", "control_encounter_num", "control_patient_num", "control_admission")


def comorbidity_pairs(facts: DataFrame) -> DataFrame:
    """Pairs of diagnosis categories that a patient has both of, with patients of each and of both, and ``lift``: how
    many times as often as chance would have it.

    A category is the first three characters of an ``ICD10GM`` anchor's code. A patient's categories are few whatever
    the number of facts, so pairs are formed within patients and counted where they arise.
    """
    concept, modifier, _ = fact_columns()
    category = F.substring(concept, len("ICD10GM:") + 1, 3)
    found = facts.where(concept.startswith("ICD10GM:") & (modifier == ANCHOR) & (category != "")).select("patient_num", category.alias("category"))
    patients = stage_table(facts.sparkSession, found.groupBy("patient_num").agg(F.array_sort(F.collect_set("category")).alias("all")), "patient-categories")
    single = patients.select(F.explode("all").alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    first = patients.select("all", F.posexplode("all").alias("place", "category_a"))
    rest = F.slice("all", F.col("place") + 2, F.size("all"))
    both = first.select("category_a", F.explode(rest).alias("category_b")).groupBy("category_a", "category_b").agg(F.count("*").alias("n_both"))
    of = lambda side: single.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"n_{side}"))
    lift = F.col("n_both").cast("double") * F.lit(patients.count()) / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.join(of("a"), "category_a").join(of("b"), "category_b").select("category_a", "category_b", "n_a", "n_b", "n_both", lift.alias("lift"))
