"""Patient numbers that denote one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from ..sources.warehouse import Warehouse
from .components import connected_components
from .skew import join_lookup


def _ties(pairs: DataFrame, key: str) -> DataFrame:
    """Each patient number of a ``key`` tied to the key's smallest one: as many links as rows, not as pairs."""
    least = pairs.groupBy(key).agg(F.min("patient_num").alias("b"))
    return join_lookup(pairs, least, key).select(F.col("patient_num").alias("a"), "b").where("a <> b")


def linked_patients(wh: Warehouse) -> DataFrame:
    """One row per patient number of the warehouse: ``patient_num``, ``group_num`` (the smallest number of its
    group), ``group_size`` and ``n_encounters`` (distinct encounters in the facts of the group).

    Numbers are linked if facts of one encounter carry both or if one pseudonym, compared exactly, belongs to
    both. Links chain. Only links are ever gathered by key, never the pairs within a group.
    """
    spark = wh.facts.sparkSession
    cases = stage_table(spark, wh.facts.select("encounter_num", "patient_num").distinct(), "case-pairs")
    names = stage_table(spark, wh.patient_map.select("patient_ide", "patient_num").distinct(), "patient-names")
    found = connected_components(_ties(cases, "encounter_num").union(_ties(names, "patient_ide")))
    numbers = wh.patients.select("patient_num").union(cases.select("patient_num")).union(names.select("patient_num")).distinct()
    grouped = numbers.join(found, numbers.patient_num == found.node, "left")
    grouped = stage_table(spark, grouped.select("patient_num", F.coalesce("component", "patient_num").alias("group_num")), "patient-groups")
    # All patients of an encounter are in one group, so its smallest number places it.
    placed = cases.groupBy("encounter_num").agg(F.min("patient_num").alias("patient_num")).join(grouped, "patient_num")
    seen = placed.groupBy("group_num").agg(F.count("*").alias("n_encounters"))
    sizes = grouped.groupBy("group_num").agg(F.count("*").alias("group_size"))
    totals = sizes.join(seen, "group_num", "left").fillna(0, ["n_encounters"])
    return join_lookup(grouped, totals, "group_num").select("patient_num", "group_num", "group_size", "n_encounters")
