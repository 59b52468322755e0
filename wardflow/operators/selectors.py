"""Selecting facts by tables of codes, and the hierarchy that codes form.

A study may define its population by thousands of code prefixes kept in a table. Every distinct code is expanded into
its own beginnings, which meet the prefixes by equality, so no fact is compared with every prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .skew import tasks_for


def beginnings(code: str, ends_at: str | None = None) -> Column:
    """All non-empty beginnings of a code, itself included; with ``ends_at`` only those that stop just before one of
    these characters, and the code."""
    c = F.col(code)
    if ends_at is None:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))), lambda i: F.substring(c, F.lit(1), i))
    end = F.lit(ends_at[0])
    alike = F.translate(c, ends_at, ends_at[0] * len(ends_at))  # as long as the code, with one kind of end
    ends = F.length(c) - F.length(F.replace(alike, end, F.lit("")))
    found = F.transform(F.sequence(F.lit(1), ends + 1), lambda n: F.substring(c, F.lit(1), F.length(F.call_function("substring_index", alike, end, n))))
    return F.filter(found, lambda beginning: (beginning != "") | (c == ""))


def codes_selected(codes: DataFrame, selectors: DataFrame) -> DataFrame:
    """Each distinct ``concept_cd`` of ``codes`` with every row of ``selectors`` whose ``prefix`` it begins with.

    Comparison is exact and case-sensitive. NULL and empty prefixes select nothing. Rows of ``selectors`` may have any
    further columns, such as the name of the code set; equal ones count once.
    """
    expanded = codes.select("concept_cd").distinct().withColumn("prefix", F.explode(beginnings("concept_cd")))
    return expanded.join(selectors.where("prefix <> ''").distinct(), "prefix")


def facts_selected(facts: DataFrame, selectors: DataFrame) -> DataFrame:
    """Facts whose code begins with any ``prefix`` of ``selectors``, each fact once."""
    return facts.join(codes_selected(facts, selectors), "concept_cd", "left_semi").select(*facts.columns)


def code_set_usage(facts: DataFrame, selectors: DataFrame) -> DataFrame:
    """What each prefix of each ``code_set`` selects: ``n_codes``, ``n_facts`` and ``n_encounters``, zeros included."""
    by_code = facts.groupBy("concept_cd", "encounter_num").agg(F.count("*").alias("n"))
    found = by_code.join(codes_selected(facts, selectors), "concept_cd").groupBy("code_set", "prefix").agg(
        F.count_distinct("concept_cd").alias("n_codes"), F.sum("n").alias("n_facts"), F.count_distinct("encounter_num").alias("n_encounters")
    )
    return selectors.select("code_set", "prefix").distinct().join(found, ["code_set", "prefix"], "left").fillna(0)


def concept_tree_counts(facts: DataFrame) -> DataFrame:
    """Codes, facts, encounters and patients under every ``node`` of the code hierarchy: each code and its beginnings
    before a ``:`` or ``.``. A patient or encounter with several codes under a node counts once there."""
    nodes = F.explode(beginnings("concept_cd", ":.")).alias("node")
    tasks = tasks_for(facts)

    def under_nodes(key: str, distinct: str) -> DataFrame:
        # A key meets in one task only once it has a row per code, as one monitoring feed may hold a tenth of the facts.
        by_code = facts.repartition(tasks, key, "concept_cd").groupBy(key, "concept_cd").agg(F.count("*").alias("n"))
        by_node = by_code.repartition(tasks, key).select(key, "n", nodes).groupBy(key, "node").agg(F.sum("n").alias("n"))
        return by_node.groupBy("node").agg(F.sum("n").alias("n_facts"), F.count(key).alias(distinct))

    codes = facts.select("concept_cd").distinct().select(nodes).groupBy("node").agg(F.count("*").alias("n_codes"))
    counts = under_nodes("encounter_num", "n_encounters").join(under_nodes("patient_num", "n_patients").drop("n_facts"), "node")
    return codes.join(counts, "node").select("node", "n_codes", "n_facts", "n_encounters", "n_patients")
