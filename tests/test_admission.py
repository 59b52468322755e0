"""Models on numbers and texts: what they learn, what they may see, and how they are kept."""

import math
import random
import tempfile

from wardflow.plans import admission, fever, study


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_admission_model_on_unseen_patients(spark, sf001):
    path = new_folder() + "/model"
    rows = study.admission_model(spark, sf001, path=path).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.patient_num, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values()) and set.union(*parts.values()) == {"train", "validation", "test"}
    share = lambda part: sum(r.part == part for r in rows) / len(rows)
    assert 0.2 < share("test") < 0.4 and 0.05 < share("validation") < 0.25
    train = [r.admitted for r in rows if r.part == "train"]
    base = sum(train) / len(train)
    loss = lambda guess: -sum(math.log(guess(r) if r.admitted else 1 - guess(r)) for r in rows if r.part == "test")
    assert loss(lambda r: r.probability) <= 1.05 * loss(lambda r: base)
    trees = fever.restore_model(path).stages[-1]
    assert 1 <= trees.getNumTrees <= admission.BOOSTING["max_iter"]
    again = study.admission_model(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_text_features_train_persist_and_score(spark):
    draw = random.Random(14)
    schema = "kind string, level int, nothing double, y int, held boolean"
    rows = [(k := draw.choice(["a", "b", None, "ü "]), n := draw.randint(0, 9), None, int(k == "b" or n > 7), i % 5 == 0) for i in range(600)]
    data, path = spark.createDataFrame(rows, schema), new_folder() + "/model"
    model = fever.train_classifier(data, ["kind", "level", "nothing"], "y", validation="held")
    fever.persist_model(model, path)
    new = spark.createDataFrame([("b", 1, None, 0, False), ("a", 1, None, 0, False), (None, 9, 1.0, 0, False), ("unseen", None, None, 0, False)], schema)
    scores = [r.probability for r in fever.score_rows(model, new).collect()]
    assert scores == [r.probability for r in fever.score_rows(fever.restore_model(path), new).collect()]
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] > 0.7


def test_rare_texts_share_a_category(spark, monkeypatch):
    monkeypatch.setattr(fever, "CATEGORIES", 2)
    data = spark.createDataFrame([(t,) for t in "aaabbc"] + [(None,)], "t string")
    assert fever.category_index(data, "t").labels == ["a", "b"]
    assert [r[1] for r in fever.category_index(data, "t").transform(data.distinct().orderBy("t")).collect()] == [2, 0, 1, 2]
