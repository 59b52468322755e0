"""Facts of a cohort, and child tables: one row per anchor fact, enriched from sibling facts.

An *anchor* is a fact with modifier ``@``; its *siblings* share the encounter, the ``instance_num`` and
(optionally) the code. Anchors are counted and sibling attributes reduced to one winner per instance and code in
the same aggregation, so a child table reads the facts once; repeated anchors come back from their counts.

Facts meet the cohort by encounter and day: an encounter that gathers a large share of all facts, such as a
monitoring feed, is spread over many tasks, whose partial winners are then combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .pivot import Attribute, unwrap, winner
from .skew import shuffled

#: Parts that the days of one encounter are dealt to. Most encounters last a day or two and stay whole.
SPREAD = 32


def cohort_encounters(cohort: DataFrame) -> DataFrame:
    """Distinct encounter keys of a cohort, for semi-joining facts."""
    return cohort.select("encounter_num").distinct()


def facts_of_cohort(facts: DataFrame, cohort: DataFrame, selector: Column, spread: int = SPREAD) -> DataFrame:
    """Facts matching ``selector`` whose encounter belongs to the cohort.

    The selector is applied before the semi join so that Catalyst pushes it into the scan. The join's keys are
    the encounter and one of ``spread`` parts that the fact's day falls into. They are always shuffled: Spark sizes
    them up before they are multiplied by the parts, and would broadcast far more than fits into the driver.
    """
    part = F.coalesce(F.pmod(F.unix_date(F.to_date("start_date")), F.lit(spread)), F.lit(0)).alias("_part")
    keys = cohort_encounters(cohort).select("encounter_num", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_part"))
    return facts.where(selector).select("*", part).join(shuffled(keys), ["encounter_num", "_part"], "left_semi").select(*facts.columns)


def anchors_with_siblings(
    family: DataFrame,
    cohort: DataFrame,
    anchor: Column,
    columns: dict[str, Column],
    siblings: Sequence[Attribute],
    instance_siblings: Sequence[Attribute] = (),
) -> DataFrame:
    """One row per anchor fact and per cohort row of its encounter, repeats kept, with sibling winners.

    ``family`` holds the cohort's facts of one code family. ``columns`` are computed from each fact; ``siblings``
    win among the facts of the same instance that agree in all of them, ``instance_siblings`` among all facts of
    the instance.
    """
    instance = ["encounter_num", "instance_num"]
    reduced = family.groupBy(*instance, *[c.alias(name) for name, c in columns.items()]).agg(
        F.count_if(anchor).alias("_anchors"), *[winner(a) for a in (*siblings, *instance_siblings)]
    )
    if instance_siblings:
        whole = Window.partitionBy(*instance)
        reduced = reduced.withColumns({a.name: F.max(a.name).over(whole) for a in instance_siblings})
    rows = reduced.where("_anchors > 0").join(shuffled(cohort.select("encounter_num")), "encounter_num")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_anchors"))))
    return rows.select(*instance, *columns, *[unwrap(a) for a in (*siblings, *instance_siblings)])
