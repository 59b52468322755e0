"""The attrition funnel of any reporting period, from a stored summary instead of the facts.

The summary holds, for every month of admission and every cohort step, one theta sketch of the cases left after
the step and one of their patients. Sketches of months add up to those of longer periods, in which a patient with
several visits counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalars import month_start
from ..operators.cohort import STEP_FLAGS

#: Steps by their flag: what is left after each of them.
STEPS = dict(zip(("base", "consent", "age", "diagnosis", "complaint", "code_set"), STEP_FLAGS, strict=True))
#: Binary logarithm of the entries of a sketch. Up to so many cases are counted exactly; beyond, the standard error
#: is 0.8%, whatever the number.
LOG_ENTRIES = 14


def funnel_summary(flagged: DataFrame) -> DataFrame:
    """One row per month of admission with two sketches per step, ``cases_<step>`` and ``patients_<step>``."""
    sketch = lambda what, step, flag: F.theta_sketch_agg(F.when(F.col(flag), F.col(f"{what}_num")), LOG_ENTRIES)
    sketches = [sketch(what, step, flag).alias(f"{name}_{step}") for step, flag in STEPS.items() for name, what in (("cases", "encounter"), ("patients", "patient"))]
    return flagged.groupBy(month_start("admission_date").alias("month")).agg(*sketches)


def funnel_windows(summary: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated cases and patients after each step for every run of whole months from ``first`` to ``last``, zeros
    included: ``first_month``, ``last_month``, ``step``, ``approx_cases``, ``approx_patients``."""
    between = lambda start, end: F.explode(F.sequence(start, end, F.expr("interval 1 month")))
    start, end = (F.lit(m).cast("date") for m in (first, last))
    months = summary.sparkSession.range(1).select(between(start, end).alias("month")).join(summary, "month", "left")
    # Every month joins the periods that begin by then; running unions give one period after the other.
    begun = months.withColumn("first_month", between(start, F.col("month")))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = lambda name: F.coalesce(F.theta_sketch_estimate(F.theta_union_agg(name, LOG_ENTRIES).over(so_far)), F.lit(0)).cast("double")
    steps = [F.struct(F.lit(s).alias("step"), size(f"cases_{s}").alias("approx_cases"), size(f"patients_{s}").alias("approx_patients")) for s in STEPS]
    return begun.select("first_month", F.col("month").alias("last_month"), F.array(*steps).alias("steps")).select("first_month", "last_month", F.inline("steps"))


def read_funnel_windows(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """The same from a summary written to ``path``."""
    return funnel_windows(spark.read.parquet(path), first, last)
