"""Run a user's SQL statement over the warehouse tables with bound parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from .warehouse import Warehouse


def register_views(warehouse: Warehouse, prefix: str = "") -> None:
    """Expose the six tables as temporary views under their warehouse names."""
    for name, df in warehouse.by_name().items():
        df.createOrReplaceTempView(f"{prefix}{name}")


def run_query(
    spark: SparkSession,
    warehouse: Warehouse,
    sql: str,
    params: dict[str, Any] | None = None,
) -> DataFrame:
    """Run ``sql`` (a SELECT using ``:name`` markers) over the warehouse tables.

    Parameters are bound by Spark, never spliced into the text, so values cannot change the
    statement. The result is a lazy DataFrame; Catalyst pushes its filters into the scans.
    """
    register_views(warehouse)
    # As a subquery the statement can only read: INSERT and other commands do not parse there.
    return spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n) q", args=params or {})
