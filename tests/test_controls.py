"""Matched controls against all pairs of made-up cases, with many ties."""

import datetime as dt
import random

from wardflow.plans.controls import matched_controls

SCHEMA = "encounter_num long, patient_num long, gender string, age_in_years int, admission_date timestamp_ntz"


def test_controls_are_the_nearest_of_all_candidates(spark):
    draw, start = random.Random(15), dt.datetime(2023, 1, 30)
    person = lambda k: (k, draw.randint(1, 50) + 100 * (k % 2), draw.choice(["W", "M", None]), draw.choice([40, 41, None]), start + dt.timedelta(days=draw.randint(0, 5) * draw.choice([1, 30])))
    rows = [person(k) for k in range(500)]
    cases, candidates = ([r for r in rows if r[0] % 2 == side] for side in (0, 1))
    found = matched_controls(*(spark.createDataFrame(part, SCHEMA).repartition(3) for part in (cases, candidates)), most=4)
    expected = []
    for e, p, sex, age, at in cases:
        fits = sorted((abs(c[4] - at), c[0], c[1], c[4]) for c in candidates if sex and age and (c[2], c[3]) == (sex, age))
        expected += [(e, p, k, *c[1:]) for k, c in enumerate(fits[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
