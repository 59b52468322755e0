"""Edge cases of the scalar column functions, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardflow.functions import scalars as S


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_age_counts_birthdays_once_reached(spark):
    rows = [
        (dt.datetime(2000, 2, 29), dt.datetime(2018, 2, 28, 10)),
        (dt.datetime(2000, 2, 29), dt.datetime(2018, 3, 1, 10)),
        (dt.datetime(2020, 5, 1), dt.datetime(2019, 5, 1)),
        (None, dt.datetime(2019, 5, 1)),
    ]
    got = one(spark, S.age_in_years("b", "a"), rows, "b timestamp_ntz, a timestamp_ntz")
    assert got == [17, 18, -1, None]


def test_age_bands_leave_six_and_negatives_as_text(spark):
    rows = [(5,), (6,), (7,), (17,), (18,), (25,), (99,), (100,), (-2,), (None,)]
    got = one(spark, S.age_band("age"), rows, "age int")
    assert got == ["0-6", "6", "7-10", "14-17", "18-24", "25-29", "95-99", "100+", "-2", None]


def test_code_suffix_and_postcode(spark):
    rows = [("ICD10GM:I10.01",), ("ICD10GM:",), (None,)]
    assert one(spark, S.code_suffix("c", 9), rows, "c string") == ["I10.01", "", None]
    rows = [("01067",), (" 1067",), ("24",)]
    assert one(spark, S.generalize_postcode("c"), rows, "c string") == ["010", " 10", "24"]


def test_decode_passes_unknown_keys_through(spark):
    rows = [("A",), ("B",), (None,)]
    assert one(spark, S.decode("c", {"A": "alpha"}), rows, "c string") == ["alpha", "B", None]


def test_rounding_is_half_away_from_zero(spark):
    rows = [(Decimal("2.5"),), (Decimal("3.5"),), (Decimal("-2.5"),), (Decimal("2.49999"),)]
    got = one(spark, S.round_score("v"), rows, "v decimal(18,5)")
    assert got == [Decimal("3"), Decimal("4"), Decimal("-3"), Decimal("2")]


def test_fever_threshold_and_decimal_scale(spark):
    rows = [(Decimal("37.99"),), (Decimal("38"),), (Decimal("37.6"),)]
    assert one(spark, S.threshold_label("v", 38), rows, "v decimal(18,5)") == [0, 1, 0]
    assert one(spark, S.number_as_text("v"), [(Decimal("2023"),)], "v decimal(18,5)") == ["2023.00000"]


def test_month_start_and_durations(spark):
    rows = [(dt.datetime(2023, 3, 15, 10, 30), dt.datetime(2023, 3, 15, 12, 0))]
    schema = "s timestamp_ntz, e timestamp_ntz"
    assert one(spark, S.month_start("s"), rows, schema) == [dt.date(2023, 3, 1)]
    assert one(spark, S.minutes_between("s", "e"), rows, schema) == [90.0]
    assert one(spark, S.hours_between("e", "s"), rows, schema) == [-1.5]
    assert one(spark, F.lit(1), rows, schema) == [1]


def test_like_patterns_become_pushable_predicates(spark):
    from wardflow.functions.selectors import like, not_like

    rows = [("CLINI:REFERRAL:VAP",), ("CEDIS:003",), ("X_TRANSFER_Y",), ("cedis:003",)]
    schema = "c string"
    assert one(spark, like("c", "CEDIS%"), rows, schema) == [False, True, False, False]
    assert one(spark, like("c", "%TRANSFER%"), rows, schema) == [False, False, True, False]
    assert one(spark, like("c", "CEDIS:003"), rows, schema) == [False, True, False, False]
    assert one(spark, like("c", "%:003"), rows, schema) == [False, True, False, True]
    assert one(spark, like("c", "X_T%"), rows, schema) == [False, False, True, False]
    assert one(spark, not_like("c", "CLINI:%"), rows, schema) == [False, True, True, True]
