"""Reference SQL (DuckDB dialect) stating what a query returns, used to test the Spark jobs.

Each ``<query>.sql`` file is one statement over the warehouse tables registered as views under
their own names. A file whose first line is ``-- cohort`` continues the shared study-cohort CTEs of
``_cohort.sql`` (admission window 2023-01-01 to 2023-12-31); ``{name}`` inside a file stands for the
SELECT of ``name.sql``, so report statements reuse the table statements they summarise. ``$REGISTRY``
and ``$registry`` stand for the registry's code in upper and lower case. Winners are
picked with ``ORDER BY ... LIMIT 1`` per value, independent of the Spark aggregation.
"""

from __future__ import annotations

import re
from importlib import resources

_HEADER = "-- cohort"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    text = _read(name).strip()
    if text.startswith(_HEADER):
        text = text[len(_HEADER):].strip()
    return text


def _expand(text: str) -> str:
    return re.sub(r"\{(\w+)\}", lambda m: _body(m.group(1)), text)


def reference_sql(name: str, registry: str) -> str:
    """The full DuckDB statement for query ``name`` over the tables of a registry."""
    return _statement(name).replace("$REGISTRY", registry).replace("$registry", registry.lower())


def _statement(name: str) -> str:
    text = _read(name).strip()
    if text.startswith(_HEADER):
        body = _expand(text[len(_HEADER):].strip())
        cohort = _read("_cohort").strip()
        joiner = "\n" if body.startswith(",") else "\n"
        return f"WITH {cohort}{joiner}{body}"
    return _expand(text)


def reference_names() -> list[str]:
    """The queries that have reference SQL."""
    found = (p.name for p in resources.files(__package__).iterdir())
    return sorted(n.removesuffix(".sql") for n in found if n.endswith(".sql") and not n.startswith("_"))


def reference_queries(registry: str) -> dict[str, str]:
    """Every query with reference SQL, by name."""
    return {name: reference_sql(name, registry) for name in reference_names()}
