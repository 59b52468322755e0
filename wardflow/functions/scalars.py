"""Scalar column functions. Each returns a native ``Column`` that stays inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_in_years(birth: ColumnOrName, at: ColumnOrName) -> Column:
    """Completed years from ``birth`` to ``at``; a birthday counts once reached.

    Born 2000-02-29 gives 17 on 2018-02-28 and 18 on 2018-03-01. Negative if born after ``at``;
    NULL if either side is NULL.
    """
    return F.timestamp_diff("YEAR", _col(birth), _col(at)).cast("int")


#: Default age bands: (label, lowest age, highest age). Age 6 is deliberately in no band.
AGE_BANDS: tuple[tuple[str, int, int], ...] = (
    ("0-6", 0, 5),
    ("7-10", 7, 10),
    ("11-13", 11, 13),
    ("14-17", 14, 17),
    ("18-24", 18, 24),
    *tuple((f"{lo}-{lo + 4}", lo, lo + 4) for lo in range(25, 100, 5)),
)
OPEN_BAND: tuple[str, int] = ("100+", 100)


def age_band(
    age: ColumnOrName,
    bands: Iterable[tuple[str, int, int]] = AGE_BANDS,
    open_band: tuple[str, int] | None = OPEN_BAND,
) -> Column:
    """Label of the band holding ``age``; an age in no band becomes its decimal text, NULL stays NULL."""
    age = _col(age)
    expr = None
    for label, lo, hi in bands:
        cond = (age >= lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if open_band is not None:
        label, lo = open_band
        expr = F.when(age >= lo, F.lit(label)) if expr is None else expr.when(age >= lo, F.lit(label))
    fallback = age.cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def code_suffix(code: ColumnOrName, position: int) -> Column:
    """Text from 1-based ``position`` on; ``''`` past the end, NULL for NULL."""
    return F.substr(_col(code), F.lit(position))


def generalize_postcode(text: ColumnOrName, length: int = 3) -> Column:
    """The first ``length`` characters, leading zeros and blanks included ('01067' gives '010')."""
    return F.substring(_col(text), 1, length)


def decode(key: ColumnOrName, labels: Mapping[str, str], default: Column | None = None) -> Column:
    """Map whole-string keys to labels; other keys give ``default`` (the key itself if omitted)."""
    key = _col(key)
    expr = None
    for k, v in labels.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    fallback = key if default is None else default
    return fallback if expr is None else expr.otherwise(fallback)


def first_match(rules: Iterable[tuple[Column, Column]], default: Column | None = None) -> Column:
    """Ordered rules ``(condition, value)``; the first true condition wins (a ``CASE`` chain)."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def code_flag(condition: Column, yes: str, no: str) -> Column:
    """``yes`` where the condition holds, ``no`` where it fails, NULL where it is NULL."""
    return F.when(condition, F.lit(yes)).when(~condition, F.lit(no))


def round_score(value: ColumnOrName) -> Column:
    """Round to a whole number, halves away from zero (2.5 gives 3)."""
    return F.round(_col(value), 0).cast("decimal(18,0)")


def number_as_text(value: ColumnOrName) -> Column:
    """Numeric value as text at its stored scale (a decimal(18,5) 2023 becomes '2023.00000')."""
    return _col(value).cast("string")


def threshold_label(value: ColumnOrName, cut: float = 38) -> Column:
    """1 if ``value`` is at least ``cut``, else 0 (a NULL value gives 0)."""
    return F.when(_col(value) >= F.lit(cut), F.lit(1)).otherwise(F.lit(0)).cast("int")


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in hours as double (negative spans kept), microsecond precise."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 3.6e9


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in minutes as double (negative spans kept), microsecond precise."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 6.0e7
