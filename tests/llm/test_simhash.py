"""SimHash fingerprints, BK-trees and components against plain versions over all pairs."""

import random
import re

import numpy as np
import xxhash

from wardflow.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    """Smallest id of every row's component, by depth-first search over all pairs."""
    ids = list(prints)
    near = {a: [b for b in ids if (prints[a] ^ prints[b]).bit_count() <= 2] for a in ids}
    found = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (a := stack.pop()) not in found:
                found[a] = start
                stack += near[a]
    return found


TEXTS = [None, "", "  \t\n", "One", "one TWO", "a b c", "A\x0bB\x0cc", "Ünï ÀB c d\x1ce f", "x " * 500, "ß" * 9, "a a a a a a b b"]


def test_fingerprints_equal_the_plain_version(monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 7)
    draw = random.Random(1)
    texts = TEXTS + [" ".join(draw.choices(["Ab", "cd", "é", "f"], k=draw.randint(1, 40))) for _ in range(50)]
    for text in texts:
        assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text), text


def test_trees_find_exactly_the_near_fingerprints():
    draw = random.Random(2)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 4))) & (1 << 64) - 1 for c in centres for _ in range(60)}
    prints = np.array(sorted(prints), np.uint64)
    root = np.repeat([0, 100], [100, len(prints) - 100])  # two trees
    forest = simhash.BKForest(prints, root)
    found = {(int(a), int(b)) for rows, nodes in forest.near(np.arange(len(prints))) for a, b in zip(rows, nodes)}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert found == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near))) if root[a] == root[b]}


def test_components_of_documents_equal_the_plain_version(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_ROWS", 8)  # splits shards again and again
    monkeypatch.setattr(simhash, "SEARCHES", 16)
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdef", k=4))
    rows = list(enumerate(TEXTS, 1000))
    for base in range(4):
        text = [word() for _ in range(300)]
        for k in range(60):  # near copies with a few words changed
            text[draw.randrange(300)] = word()
            rows.append((base * 100 + k, " ".join(text)))
    rows += [(5000 + k, rows[-1][1]) for k in range(40)] + [rows[20]]
    found = simhash.similar_fingerprints(documents(rows)).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = plain_components(prints)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted((i, f"{prints[i]:016x}", expected[i]) for i, _ in rows)
    assert len(set(expected.values())) < len(expected) / 2


def test_missing_ids_and_no_documents(documents):
    found = simhash.similar_fingerprints(documents([(None, "a b c d"), (None, "q r s t"), (7, "a b c d")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (7, 7)]
    assert simhash.similar_fingerprints(documents([]).where("false")).collect() == []
