"""Releasing the encounter table at the finest level at which nobody stands out.

A level rounds ages down to a multiple of some years, cuts postcodes to some characters and keeps or drops the sex.
Its combinations of the three must each hold several patients.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of each attribute, finest first; 0 drops it.
AGE_WIDTHS, PLZ_LENGTHS, SEXES = (5, 10, 20, 0), (3, 2, 1, 0), (True, False)
LEVELS = tuple(product(AGE_WIDTHS, PLZ_LENGTHS, SEXES))
SCHEMA = "age_width int, plz_length int, with_sex boolean"


def rounded_age(age: Column, width: Column) -> Column:
    """``age`` rounded down to a multiple of ``width``; NULL for width 0."""
    return F.when(width > 0, F.floor(age / width) * width).cast("int")


def shortened(postcode: Column, length: Column) -> Column:
    """The first ``length`` characters; NULL for length 0."""
    return F.when(length > 0, F.substring(postcode, F.lit(1), length))


def level_sizes(people: DataFrame, least: int = 5) -> list[dict]:
    """Every level with its ``n_combinations``, the ``min_patients`` in one of them (None without rows), and whether it
    is the ``released`` one: of the levels with at least ``least`` patients in every combination, that with most
    combinations, then the longest postcode, the finest age, the sex kept.

    ``people`` has ``patient_num``, ``age_in_years``, ``plz_kurz`` and ``gender``. NULL is a value of its own.
    """
    # Rows that no level tells apart are one before they are copied to all levels.
    finest = people.select("patient_num", rounded_age(F.col("age_in_years"), F.lit(AGE_WIDTHS[0])).alias("age"), "plz_kurz", "gender").distinct()
    keys = ("age_width", "plz_length", "with_sex")
    levels = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(keys, level, strict=True)]) for level in LEVELS])
    each = finest.select("*", F.inline(levels))
    attributes = {"age": rounded_age(F.col("age"), F.col("age_width")), "plz": shortened(F.col("plz_kurz"), F.col("plz_length")), "sex": F.when(F.col("with_sex"), F.col("gender"))}
    groups = each.groupBy(*keys, *[c.alias(name) for name, c in attributes.items()]).agg(F.count_distinct("patient_num").alias("n"))
    found = {tuple(r[k] for k in keys): (r.groups, r.least) for r in groups.groupBy(*keys).agg(F.count("*").alias("groups"), F.min("n").alias("least")).collect()}
    sizes = {level: found.get(level, (0, None)) for level in LEVELS}
    fine = lambda level: (sizes[level][0], level[1], -AGE_WIDTHS.index(level[0]), level[2])
    best = max((level for level, (_, n) in sizes.items() if n is not None and n >= least), key=fine, default=None)
    return [dict(zip(keys, level, strict=True)) | {"n_combinations": n, "min_patients": fewest, "released": level == best} for level, (n, fewest) in sizes.items()]


def generalised(table: DataFrame, ages: DataFrame, level: dict) -> DataFrame:
    """The encounter table with age, postcode and sex as ``level`` has them.

    ``ages`` gives ``age_in_years`` by encounter and patient. The age band becomes that of the level (``40-49``), the
    full postcode goes, and what the level drops is NULL.
    """
    width, length = level["age_width"], level["plz_length"]
    begins = rounded_age(F.col("age_in_years"), F.lit(width))
    return table.join(ages.select("encounter_num", "patient_num", "age_in_years"), ["encounter_num", "patient_num"]).withColumns({
        "altersgruppe": F.concat_ws("-", begins, begins + (width - 1)) if width else F.lit(None).cast("string"),
        "plz_kurz": shortened(F.col("plz_kurz"), F.lit(length)),
        "geschlecht": F.col("geschlecht") if level["with_sex"] else F.lit(None).cast("string"),
    }).drop("age_in_years", "plz")
