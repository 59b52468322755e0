"""Entity-attribute-value to wide: pick one winning fact per key and attribute.

An :class:`Attribute` names an output column, a selector (a predicate over a fact row) and a value
expression. When several facts of a key match, the winner is the greatest by the attribute's rank,
by default the latest ``start_date``, then the greatest ``concept_cd``, then the greatest value,
NULLs lowest. A winner's NULL value stays NULL.

All attributes are computed in **one** scan and **one** aggregation keyed on the grouping columns:
``max(when(selector, struct(rank..., value)))`` per attribute. The aggregation combines partially
on the map side, so a key that holds a large share of the facts (a monitoring feed, a test
encounter) is reduced before the shuffle instead of landing whole on one task, as a window
``row_number()`` would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Attribute:
    """One wide column: ``name`` from facts matching ``when``, valued by ``value``.

    ``rank`` lists the ordering columns before the value itself; the default ranks by
    ``start_date`` then ``concept_cd``; the value itself breaks remaining ties.
    """

    name: str
    when: Column
    value: Column
    rank: Sequence[Column] = field(default_factory=lambda: (F.col("start_date"), F.col("concept_cd")))


def any_of(predicates: Sequence[Column]) -> Column:
    """OR of the predicates (FALSE for none)."""
    if not predicates:
        return F.lit(False)
    return reduce(lambda a, b: a | b, predicates)


def winner(attr: Attribute) -> Column:
    """Aggregate expression for one attribute: the greatest struct of (rank..., value)."""
    cached = attr.__dict__.get("_winner")
    if cached is None:
        parts = [c.alias(f"r{i}") for i, c in enumerate(attr.rank)]
        parts.append(attr.value.alias("v"))
        cached = F.max(F.when(attr.when, F.struct(*parts))).alias(attr.name)
        object.__setattr__(attr, "_winner", cached)
    return cached


def pivot_facts(
    facts: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[Attribute],
    prefilter: bool = True,
) -> DataFrame:
    """One row per key with at least one matching fact, one column per attribute.

    ``prefilter`` first keeps only facts that match some selector, with a predicate that Catalyst
    pushes into the parquet scan (predicates inside ``when`` are not pushed).
    """
    if prefilter:
        facts = facts.filter(any_of([a.when for a in attributes]))
    agg = facts.groupBy(*keys).agg(*[winner(a) for a in attributes])
    return agg.select(*keys, *[unwrap(a) for a in attributes])


def unwrap(attr: Attribute) -> Column:
    """The winning value out of the aggregated struct, under the attribute's name."""
    cached = attr.__dict__.get("_unwrap")
    if cached is None:
        cached = F.col(attr.name).getField("v").alias(attr.name)
        object.__setattr__(attr, "_unwrap", cached)
    return cached

