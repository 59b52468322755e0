"""Classifiers on held-out made-up texts, archives as round trips, neighbours against all distances."""

import random
import tempfile

import numpy as np
import pytest

from wardflow.llm import neighbours, quality, toxicity, warc

DRAW = random.Random(8)
PLAIN = ["".join(DRAW.choices("aeinrst", k=DRAW.randint(2, 8))) for _ in range(400)]
RUDE = ["blorgh", "zumpfex", "quaddle"]  # made up for the test


def ordinary():
    return DRAW.choices(PLAIN, k=DRAW.randint(5, 60))


def test_toxicity_finds_single_words(spark):
    texts, labels = [], []
    for k in range(600):
        words = ordinary()
        if k % 5 == 0:
            words.insert(DRAW.randint(0, len(words)), DRAW.choice(RUDE))
        texts.append(" ".join(words))
        labels.append(int(k % 5 == 0))
    sample = spark.createDataFrame([(k, t, y) for k, (t, y) in enumerate(zip(texts, labels))], "doc_id long, text string, y int").repartition(3)
    model = toxicity.fit(sample.where("doc_id < 400"))
    hits = [(model.score(t) >= 0.5) == bool(y) for t, y in zip(texts[400:], labels[400:])]
    assert np.mean(hits) > 0.97 and 0 <= model.score("") < 0.5


@pytest.mark.parametrize("toxic", [0, 1, 2, 20])
def test_toxicity_learns_from_few_or_equal_labels(spark, documents, toxic):
    rows = [(k, f"{' '.join(ordinary())} {'blorgh ' * 9 * (k < toxic)}") for k in range(20)] + [(None, None), (50, "")]
    labels = spark.createDataFrame([(k, int(k < toxic)) for k in range(20)] + [(50, None)], "doc_id long, toxic int")
    assert toxicity.without_toxic(documents(rows), labels).count() == (0 if toxic == 20 else 22)


def test_quality_tells_junk_from_prose(spark, documents):
    junk = lambda: [w.upper() + "!!" for w in ordinary()] if DRAW.random() < 0.5 else [DRAW.choice(PLAIN)] * 30
    rows = [(k, " ".join(junk() if k % 4 == 0 else ordinary())) for k in range(500)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(500)] + [(3, 0), (7, None)], "doc_id long, quality int")
    texts, known = quality.labelled_sample(documents(rows), labels, "quality", 300)
    assert len(texts) <= 300 and {0, 1} == set(known)
    scored = quality.score_texts(documents([*rows, (900, None), (901, "")]), quality.fit(texts, known), 0.3).collect()
    held = [(r.predicted == 1) == (r.doc_id % 4 > 0) for r in scored if r.held_out and r.doc_id < 500]
    assert len(scored) == 502 and np.mean(held) > 0.95 and all(0 <= r.score <= 1 for r in scored)


def test_archives_round_trip(spark):
    rows = [(5, "u5", "same"), (3, "u3", "same"), (3, "u3", "same"), (8, None, None), (9, "u 9", ""), (10, "u10", "é" * 70_000), (None, "x", "same"), (11, "u11", "alone")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = warc.read_archives(archives, folder).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in got if r.page_id) == sorted((i, len((h or "").encode()), warc.payload_digest((h or "").encode())) for i, _, h in rows if i)
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(5, 3), (3, 3), (None, 3), (9, 8)}
    assert {r.page_id: r.payload for r in got if r.payload is not None} == {3: b"same", 8: b"", 10: ("é" * 70_000).encode(), 11: b"alone"}
    damaged = warc.record(1, 1, "u", b"payload", None, False, "2024-01-01T00:00:00Z").replace(b"payload", b"pAyload")
    with pytest.raises(ValueError):
        warc.parse_record(damaged)


def test_neighbours_are_exact_at_factor_one(spark):
    values = np.random.default_rng(1).normal(size=(3000, 8)).astype("f4")
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(5000 + k, rows) for k, rows in enumerate([values[7].tolist()] * 3)]
    odd = [(7000, None), (7001, [0.0] * 8), (7002, [float("nan")] * 8), (7003, [None] * 8), (7004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0"), 5, 1.0).orderBy("query_id", "rank").collect()
    stored = np.array([v for _, v in rows], float)
    ids, at = np.array([i for i, _ in rows]), 0
    for query in sorted(i for i, _ in rows if i % 100 == 0):
        scores = stored @ stored[list(ids).index(query)]
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != query][:5]
        assert [r.vec_id for r in got[at : at + 5]] == ids[order].tolist()
        at += 5
    assert at == len(got)
    assert neighbours.nearest(table.where("vec_id < 0"), table, 5).count() == 0


@pytest.mark.parametrize("relax", [1.0, 1.25])
def test_neighbours_of_sparse_vectors_are_exact(relax):
    draw = np.random.default_rng(3)
    vectors = np.zeros((4096, 32, 17))
    for row in vectors:  # equal lengths, orthogonal to the vectors of other topics: most distances tie
        topic = row[draw.integers(32)]
        topic[0], topic[draw.choice(range(1, 17), 4, replace=False)] = 1, 0.5
    vectors = vectors.reshape(4096, -1)
    ids, asked = np.arange(4096), np.arange(0, 4096, 20)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    _, got = neighbours.VantageTree(ids, vectors, 2**0.5).search(asked, vectors[asked], 20, relax)
    assert np.allclose(got, -np.sort(-scores, axis=1)[:, :20])
