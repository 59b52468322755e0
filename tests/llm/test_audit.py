"""The filter audit against a plain version that runs every order of filters document by document."""

import random
import re
from itertools import permutations

import pytest

from wardflow.llm import audit

ODD = [None, "", " ", "A", "é\tB\x0b\x0cC", "  x\x1cy", "#" * 3, "a" * 50, "\U0001f600 a a"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


@pytest.mark.parametrize("size", [1, 3, 1 << 20])
def test_one_pass_counts_like_patterns(monkeypatch, size):
    monkeypatch.setattr(audit, "SLICE", size)
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choices("aB é#\n\U0001f600", k=draw.randint(1, 60))) for _ in range(200)]
    for text in texts:
        assert audit.text_counts((text or "").encode()) == plain_counts(text or ""), repr(text)


def plain_audit(rows, labels):
    kinds = []
    for i, text, lang in rows:
        words, distinct, capitals, points, symbols = plain_counts(text or "")
        copy = any(j < i for j, other, _ in rows if (other or "") == (text or ""))
        tests = (words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * points, symbols > 0, copy)
        kinds.append((lang or "", {f for f, fails in zip("ABCDE", tests) if fails}, *labels.get(i, (0, 0))))
    out = {}
    for part in {k[0] for k in kinds}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [k for k in kinds if k[0] == part], []
            for step, f in enumerate(order, 1):
                here = [k for k in left if f in k[1]]
                left = [k for k in left if f not in k[1]]
                unique = sum(k[1] == {f} for k in kinds if k[0] == part)
                out[part, order, step] = [len(left), len(here), sum(f in k[1] for k in gone), unique, sum(k[2] for k in here), sum(k[3] for k in here)]
                gone += here
    for (part, order, step), row in out.items():
        row.append(sum(r[1] for (p, o, s), r in out.items() if p == part and o[s - 1] == order[step - 1]))
    return {k: tuple(v) for k, v in out.items()}


def test_interactions_equal_the_plain_version(spark):
    draw = random.Random(6)
    texts = [t for t in ODD]
    for _ in range(40):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(draw.choice([20, 120]))]
        if draw.random() < 0.4:
            words = [w.upper() for w in words]
        if draw.random() < 0.4:
            words += words[:60]
        texts.append(" ".join(words) + draw.choice(["", "", " #"]))
    rows = [(k, draw.choice(texts), draw.choice(["de", "en", "", None])) for k in range(300)]
    rows += [(300 + k, texts[-1], "de") for k in range(150)]  # copies of one text
    labels = {k: (draw.randint(0, 1), draw.randint(0, 1)) for k in range(0, 450, 2)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, words int, part string").repartition(4)
    found = audit.filter_interactions(docs, spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): tuple(r[n] for n in names) for r in found.collect()} == plain_audit(rows, labels)


def test_repeated_rows_missing_ids_and_no_documents(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (None, "x", "en"), (2, "x", "en")], schema)
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    first = {r.filter_order: r for r in audit.filter_interactions(docs, labels).where("step = 1").collect()}
    assert (first["EABCD"].removed, first["EABCD"].good_lost, first["ABCDE"].good_lost, first["ABCDE"].toxic_lost) == (1, 0, 2, 2)
    assert audit.filter_interactions(docs.where("false"), labels).collect() == []
