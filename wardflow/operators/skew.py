"""Joins and groupings that stay even when one key holds a large share of the rows, or when the keys are many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one in so many rows, so there are fewer hot keys than that.
HOT_SHARE = 1000

#: Rows that a task gets on average when :func:`tasks_for` sets their number.
ROWS_PER_TASK = 500_000


def shuffled(keys: DataFrame) -> DataFrame:
    """``keys`` for a join that shuffles both sides, whatever Spark takes for their size.

    It goes by the size of the files, where keys and dates need a tenth of what they fill in memory, and would
    broadcast millions of cases. Several such joins at once fill the driver. For tables with a row per case or patient.
    """
    return keys.hint("merge")


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` to, by ``repartition`` with the keys, before a grouping that leaves most apart.

    Otherwise each task would first group what it reads of a file, and then as many rows as fit into a shuffle's
    usual number of compressed bytes: millions, if they are narrow. With tasks by rows, what one holds does not grow
    with the data. The rows are counted, which takes no more than the footers of parquet files.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``lookup`` (one row per ``key``), NULL where it has none.

    Hot keys find their lookup rows by broadcast, whose size :data:`HOT_SHARE` bounds, so their rows stay
    where they are. All others are shuffled. ``rows`` is read three times; pass a written table.
    """
    least = rows.count() / HOT_SHARE
    hot = F.broadcast(rows.groupBy(key).count().where(F.col("count") > least).select(key))
    few = F.broadcast(lookup.join(hot, key, "left_semi"))
    cold = rows.join(hot, key, "left_anti").join(lookup, key, "left")
    return cold.unionByName(rows.join(hot, key, "left_semi").join(few, key, "left"))
