"""Safe releases against every level tried one by one, funnels of all periods against exact counts, code tables."""

import random
import tempfile
from collections import defaultdict

from test_plans import plan_text
from warehouse_rows import fact, warehouse

from wardflow.operators import cohort as C
from wardflow.operators import selectors
from wardflow.plans import release, study
from wardflow.plans.funnels import STEPS
from wardflow.sources.warehouse import read_warehouse

PEOPLE = "patient_num long, age_in_years int, plz_kurz string, gender string"


def plain_levels(rows, least):
    sizes = {}
    for width, length, sex in release.LEVELS:
        groups = defaultdict(set)
        for p, age, plz, gender in rows:
            groups[age // width * width if width and age is not None else None, plz[:length] if length and plz is not None else None, gender if sex else None].add(p)
        sizes[width, length, sex] = (len(groups), min(map(len, groups.values()), default=None))
    safe = [level for level, (_, n) in sizes.items() if n is not None and n >= least]
    order = lambda level: (-sizes[level][0], -level[1], level[0] or 100, not level[2])
    return sizes, min(safe, key=order, default=None)


def test_the_finest_safe_level_is_released(spark):
    draw = random.Random(11)
    for n in (0, 3, 60, 400, 4000):
        rows = [(draw.randint(1, n), draw.choice([None, *range(-1, 60)]), draw.choice([None, "", "010", "011", "10"]), draw.choice(["W", "M", " M"])) for _ in range(n)]
        sizes, best = plain_levels(rows, 5)
        found = release.level_sizes(spark.createDataFrame(rows, PEOPLE))
        level = lambda r: (r["age_width"], r["plz_length"], r["with_sex"])
        assert {level(r): (r["n_combinations"], r["min_patients"]) for r in found} == sizes
        assert [level(r) for r in found if r["released"]] == ([best] if best else [])


def test_the_released_table_holds_nothing_finer(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    (level,) = study.safe_release(spark, sf001, target=target).where("released").collect()
    table = spark.read.parquet(target)
    assert table.count() == study.study_cohort(spark, sf001).count() and "plz" not in table.columns
    groups = defaultdict(set)
    for r in table.collect():
        groups[r.altersgruppe, r.plz_kurz, r.geschlecht].add(r.patient_num)
        assert r.plz_kurz is None or len(r.plz_kurz) <= level.plz_length
        if r.altersgruppe:
            low, high = map(int, r.altersgruppe.split("-"))
            assert low % level.age_width == 0 and high - low == level.age_width - 1
    assert len(groups) == level.n_combinations and min(map(len, groups.values())) == level.min_patients >= 5


def test_funnels_of_all_periods_are_close(spark, sf001):
    wh = read_warehouse(spark, sf001)
    found = study.patient_funnel_windows(spark, sf001).collect()
    assert len(found) == 1176 * 6
    flagged = C.flag_cohort(wh, study.criteria(wh, "2021-01-01", "2024-12-31 23:59:59")).collect()
    for r in random.Random(12).sample(found, 300) + [max(found, key=lambda r: r.approx_cases)]:
        left = [f for f in flagged if f[STEPS[r.step]] and (r.first_month.year, r.first_month.month) <= (f.admission_date.year, f.admission_date.month) <= (r.last_month.year, r.last_month.month)]
        for estimate, exact in ((r.approx_cases, len({f.encounter_num for f in left})), (r.approx_patients, len({f.patient_num for f in left}))):
            assert abs(estimate - exact) <= 0.05 * exact


def test_code_tables_select_like_prefix_tests(spark):
    draw = random.Random(13)
    code = lambda most: "".join(draw.choices("ab:.", k=draw.randint(0, most)))
    facts = warehouse(spark, [fact(k, k, code(7)) for k in range(400)], [], []).facts
    prefixes = [(draw.choice("xy"), code(4)) for _ in range(40)] + [("x", None), ("x", "a"), ("x", "a"), ("y", "none")]
    table = spark.createDataFrame(prefixes, "code_set string, prefix string")
    chosen = selectors.facts_selected(facts, table)
    known = {p for _, p in prefixes if p}
    rows = facts.collect()
    assert sorted(r.encounter_num for r in chosen.collect()) == sorted(r.encounter_num for r in rows if any(map(r.concept_cd.startswith, known)))
    assert "NestedLoop" not in plan_text(chosen) and "Cartesian" not in plan_text(chosen)
    usage = {(r.code_set, r.prefix): tuple(r[2:]) for r in selectors.code_set_usage(facts, table).where("prefix <> ''").collect()}
    hits = lambda p: [r for r in rows if r.concept_cd.startswith(p)]
    assert usage == {(s, p): (len({r.concept_cd for r in hits(p)}), len(hits(p)), len(hits(p))) for s, p in prefixes if p}
