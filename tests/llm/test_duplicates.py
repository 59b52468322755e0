"""Near duplicates, repeated passages and benchmark items against brute-force versions."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm import contamination, minhash, suffixes

DRAW = random.Random(5)
WORDS = [f"w{i}" for i in range(3000)]


def text(n):
    return DRAW.choices(WORDS, k=n)


def changed(words, rate):
    return [DRAW.choice(WORDS) if DRAW.random() < rate else w for w in words]


def test_signatures_estimate_weighted_similarity():
    off = []
    for k in range(80):
        a = text(400)
        a += a[:20] * (k % 7)
        x, y = (minhash.shingles(" ".join(t)) for t in (a, changed(a, 0.02)))
        off.append((minhash.signature(*x) == minhash.signature(*y)).mean() - minhash.similarity(x, y))
    assert abs(np.mean(off)) < 0.025


def linked(rows):
    """The component of each (doc_id, text), by comparing all pairs."""
    bags = [minhash.shingles(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and ((rows[i][1] or "") == (rows[j][1] or "") or minhash.similarity(bags[i], bags[j]) >= 0.8):
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_classes_equal_brute_force_components(documents):
    rows = [(1000 + i, " ".join(text(60))) for i in range(40)]
    for k in range(12):
        base = text(200)
        rows += [(20 * k + i, " ".join(changed(base, 0.005 * (i % 4)))) for i in range(8)]
    rows += [(5000, None), (5001, ""), (5002, "two words"), (5003, "two words"), (None, "no id"), (20, rows[60][1])]
    group = linked(rows)
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    wanted = Counter((d, least[g]) for (d, _), g in zip(rows, group))
    assert Counter((r.doc_id, r.class_id) for r in minhash.near_duplicates(documents(rows)).collect()) == wanted
    kept = minhash.without_near_duplicates(documents(rows))
    assert Counter(r.doc_id for r in kept.collect()) == Counter(least.values())
    assert minhash.near_duplicates(documents([])).count() == 0


def test_one_document_of_each_class_stays(documents):
    a, b, c, d = (" ".join(text(60)) for _ in range(4))
    rows = [(None, a), (None, a), (None, f"{a} end"), (7, b), (7, c), (3, b), (None, d), (9, d), (9, d)]
    kept = [(r.doc_id, r.text) for r in minhash.without_near_duplicates(documents(rows)).collect()]
    assert len(kept) == 4 and {(7, c), (3, b), (9, d)} < set(kept)


def test_no_link_is_lost_among_many_half_similar_texts(documents):
    base = text(300)
    rows = [(i, " ".join(changed(base, 0.004 * (i % 9)))) for i in range(90)]
    group = linked(rows)
    least = {g: min(i for i, h in enumerate(group) if h == g) for g in group}
    assert 10 < len(least) < 80
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(documents(rows)).collect()} == {i: least[g] for i, g in enumerate(group)}


def without_repeats(rows, length=200):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p : p + length] for _, b in data for p in range(len(b) - length + 1))
    for i, b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if seen[b[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        yield i, sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()


def test_repeated_passages_equal_brute_force(documents):
    letters = lambda n, of="abcdé ": "".join(DRAW.choices(of, k=n))
    passages = [letters(n) for n in (150, 199, 200, 201, 230, 300, 600)]
    piece = lambda: DRAW.choice([letters(DRAW.randint(0, 150)), DRAW.choice(passages), DRAW.choice(passages)[DRAW.randint(0, 90) :]])
    rows = [(k, "".join(piece() for _ in range(DRAW.randint(0, 5)))) for k in range(120)]
    common = letters(260)
    rows += [(1000 + k, letters(DRAW.randint(0, 4), "ab") + common + letters(DRAW.randint(0, 4), "ab")) for k in range(60)]
    rows += [(2000, None), (2001, ""), (2002, "be " * 300), (2003, "be " * 300), (2004, "x" * 1000), (None, rows[3][1]), (2005, rows[5][1]), (2005, rows[5][1])]
    cut = suffixes.cut_repeated(documents(rows)).select("doc_id", "_removed", "_spans", F.sha2("_kept", 256))
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(without_repeats(rows), key=str)
    kept = suffixes.without_repeated(documents(rows))
    assert kept.columns == documents(rows).columns and kept.where("n_chars <> length(text)").count() == 0
    assert suffixes.cut_repeated(documents([])).count() == 0


def test_passages_of_documents_without_id_are_cut(documents):
    letters = lambda n: "".join(DRAW.choices("abcde ", k=n))
    shared, again = letters(240), letters(220)
    rows = [(None, letters(90) + shared + letters(50)), (1, letters(30) + shared), (None, again + letters(40) + again)]
    cut = suffixes.cut_repeated(documents(rows)).select("doc_id", "_removed", "_spans", F.sha2("_kept", 256))
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(without_repeats(rows), key=str)


def test_merge_keeps_order_and_common_prefixes():
    items = sorted((bytes(DRAW.choices(b"ab", k=DRAW.randint(0, 9))), 0, k, 0) for k in range(300))
    runs = [suffixes.front_code(r) for k in range(7) if (r := items[k::7])]
    merged = list(suffixes.merge_runs(runs))
    assert [m[1] for m in merged] == [i[0] for i in items]
    assert all(b[0] == suffixes.common_prefix(a[1], b[1]) for a, b in zip(merged, merged[1:]))


def test_items_are_found_despite_replaced_words(spark, documents):
    items = [(k, " ".join(text(n))) for k, n in enumerate((15, 30, 59, 5, 0))] + [(9, None)]
    replaced = items[1][1].split()
    replaced[4] = replaced[13] = replaced[22] = "other"
    rows = [(k, " ".join([*text(30), items[k][1].upper(), *text(30)])) for k in range(4)]
    rows += [(10, " ".join([*text(9), *replaced])), (11, " ".join(text(500))), (12, None), (13, items[2][1][:60]), (0, rows[0][1]), (None, items[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_items(documents(rows), table).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 3), (10, 1), (None, 0)}
    kept = contamination.without_items(documents(rows), table)
    assert sorted(r.doc_id for r in kept.collect()) == [11, 12, 13]


def test_words_between_hits_count(spark, documents):
    item = text(30)
    copy = [w if k in range(8) or k % 2 else "other" for k, w in enumerate(item)]  # one intact window, then every second word
    less = [w if k in range(8) or k % 4 == 1 else "other" for k, w in enumerate(item)]
    rows = [(1, " ".join([*text(20), *copy, *text(20)])), (2, " ".join(copy)), (3, " ".join([*text(20), *less]))]
    table = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_words) for r in contamination.find_items(documents(rows), table).collect()}
    assert got == {(1, 7, 19), (2, 7, 19)}


def test_only_texts_with_items_go(spark, documents):
    item = " ".join(text(20))
    rows = [(None, item), (None, "clean"), (None, None), (4, f"so {item}"), (4, "clean too")]
    kept = contamination.without_items(documents(rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean"), (None, None), (4, "clean too")}


def test_items_with_added_or_dropped_words_are_found(spark, documents):
    item, phrase = text(59), text(8)
    dropped = item[:19] + item[20:39] + item[40:]
    added = [*item[:20], "more", *item[20:40], "more", *item[40:]]
    rows = [(1, " ".join([*text(9), *dropped])), (2, " ".join([*added, *text(9)])), (3, " ".join([*text(9), *phrase, *text(9)]))]
    table = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(phrase * 4))], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_words) for r in contamination.find_items(documents(rows), table).collect()}
    assert got == {(1, 1, 57), (2, 1, 59)}
