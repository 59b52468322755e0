"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from wardflow.plans.reference_sql import reference_sql

TABLES = (
    "observation_fact",
    "patient_dimension",
    "visit_dimension",
    "patient_mapping",
    "encounter_mapping",
    "optinout_patients",
)


def reference(location: str, name: str) -> str:
    """The reference SQL of a query, for the registry that the tables at ``location`` name."""
    source = f"SELECT DISTINCT patient_ide_source FROM '{location}/patient_mapping.parquet' WHERE patient_ide_source <> 'HIVE'"
    ((registry,),) = duckdb.sql(source).fetchall()
    return reference_sql(name, registry)


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, location: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the reference rows (empty when equal)."""
    problems = []
    ref_cols, ref_rows = duckdb_rows(location, sql)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {spark_df.columns} vs {ref_cols}")
        return problems
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(ref_rows)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs reference {len(want)}")
    got_count, want_count = Counter(got), Counter(want)
    missing = list((want_count - got_count).elements())
    extra = list((got_count - want_count).elements())
    if missing or extra:
        problems.append(f"{len(missing)} reference rows missing, {len(extra)} extra")
        problems.append(f"  e.g. missing {missing[:2]}")
        problems.append(f"  e.g. extra   {extra[:2]}")
    return problems
