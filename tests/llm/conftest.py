import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def package_for_workers(spark):
    """Python workers import the package from this checkout."""
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names operators use themselves."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, size int, node string, at string"
        return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t), 1, "x", "y") for i, t in rows], schema).repartition(3)

    return make
