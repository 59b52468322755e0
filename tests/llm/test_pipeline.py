"""The whole pipeline on made-up documents with odd rows, and on none."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, mark int, _data string, _text_id long, component long, y int"


@pytest.fixture
def location(spark, tmp_path):
    """Tables with toxic documents, copies, a shared passage, a benchmark item and rows without id or text."""
    draw = random.Random(16)
    words = ["".join(draw.choices("aeinrst", k=draw.randint(3, 8))) for _ in range(2000)]
    prose = lambda n=80: " ".join(draw.choices(words, k=n))
    texts = {k: prose() for k in range(300)}
    rude = range(0, 120, 3)  # made-up rude words for the test
    texts |= {k: f"{texts[k]} blorgh {prose(3)} zumpfex {prose(3)} blorgh" for k in rude}
    shared, item = prose(60), prose(30)
    texts |= {200: texts[199], 201: f"{texts[199]} end"} | {k: f"{prose()} {shared} {prose()}" for k in (210, 211)} | {220: f"{prose()} {item} {prose()}"}
    rows = [(k, t, "en", None, 1, "x", 2, 3, 4) for k, t in texts.items()] + [(None, None, None, None, None, None, None, None, None), (230, texts[230], "en", None, 1, "x", 2, 3, 4)]
    tables = {
        "documents": spark.createDataFrame(rows, SCHEMA),
        "labels": spark.createDataFrame([(k, 1, int(k in rude)) for k in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_stages_take_effect_one_after_the_other(spark, location):
    docs, left = spark.read.parquet(f"{location}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, location)
        assert out.columns == docs.columns, name
        rows = out.collect()
        left.append({r.doc_id: r.text for r in rows})
        docs = spark.createDataFrame(rows, docs.schema)
    calm, single, cut, clean = left
    assert not any("blorgh" in (t or "") for t in calm.values()) and len(calm) > 250
    assert {199, 200, 201} <= set(calm) and {199, 200, 201} & set(single) == {199} and 230 in single
    assert all(len(cut[k]) < len(single[k]) - 200 for k in (210, 211)) and cut[199] == single[199]
    assert 220 in cut and set(cut) - set(clean) == {220}


def test_the_result_packs_what_is_left(spark, location):
    packed = corpus_pipeline.run(spark, location)
    assert packed.count() > 250 and packed.where("doc_id in (0, 3, 200, 220)").count() == 0


def test_no_documents(spark, location):
    docs = spark.read.parquet(f"{location}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, location).count() == 0
