"""Fact selectors: predicates on the code columns, written so Catalyst pushes them into scans.

A selector is a ``Column`` predicate over ``concept_cd``, ``modifier_cd`` and ``provider_id``.
:func:`like` turns a SQL ``LIKE`` pattern into the narrowest equivalent predicate: a pattern
without wildcards becomes equality, ``'X%'`` a prefix test, ``'%X'`` a suffix test and ``'%X%'``
an infix test - all of which parquet filter pushdown understands - and anything else stays a
``LIKE``. Matching is case-sensitive, as stored codes are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like(column: Column | str, pattern: str) -> Column:
    """``column LIKE pattern`` as the simplest equivalent predicate."""
    c = _col(column)
    body = pattern.strip("%")
    if "_" in pattern or "%" in body:
        return c.like(pattern)
    starts, ends = pattern.startswith("%"), pattern.endswith("%")
    if not starts and not ends:
        return c == F.lit(pattern)
    if starts and ends:
        return c.contains(body) if body else c.isNotNull()
    return c.startswith(body) if ends else c.endswith(body)


def not_like(column: Column | str, pattern: str) -> Column:
    return ~like(column, pattern)


def code_in(codes: Iterable[str], column: str = "concept_cd") -> Column:
    return F.col(column).isin(*list(codes))


def select_facts(facts: DataFrame, selector: Column, columns: Iterable[str] | None = None) -> DataFrame:
    """Facts matching ``selector``, optionally projected to ``columns`` (both reach the scan)."""
    selected = facts.filter(selector)
    return selected.select(*columns) if columns is not None else selected
