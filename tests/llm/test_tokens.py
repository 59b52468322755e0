"""Token counts, packing and shards against the tokenizer library and an exhaustive packer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardflow.llm import bpe, packing, sharding
from wardflow.llm.common import tokenizer_file

PARTS = list("ab tT're \n\n  \t\0<|é²ⅧΣσİ中́　\x1c!?1239") + ["<|endoftext|>", "aaaaaaa", "'ll", " the"]


def made_up_texts(n, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(n)] + ["", " ", "a" * 5000, " " * 300]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    spec, texts = tokenizer_file(name), made_up_texts(4000)
    wanted = [e.ids for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    if name.startswith("byte"):
        assert bpe.TokenCounter(spec).count(texts) == [len(i) for i in wanted]
    else:
        assert [np.frombuffer(b, "<u4").tolist() for b in packing.WordEncoder(spec).encode(texts)] == wanted


def test_counts_keep_odd_rows(documents):
    docs = documents([(1, "the the"), (1, "the the"), (2, None), (3, ""), (None, "é")])
    got = sorted(map(tuple, bpe.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()), key=str)
    assert got == sorted([(1, 7, 2), (1, 7, 2), (2, 0, 0), (3, 0, 0), (None, 2, 1)], key=str)


def fewest(items, capacity):
    best, items = [len(items)], sorted(items, reverse=True)

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for k in {b: k for k, b in enumerate(bins) if b + items[i] <= capacity}.values():
            place(i + 1, [b + items[i] * (j == k) for j, b in enumerate(bins)])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best[0]


def test_reduction_fixes_only_optimal_sets():
    draw = random.Random(2)
    for _ in range(200):
        capacity = draw.choice([7, 10, 20, 100])
        items = [draw.randint(1, capacity) for _ in range(draw.randint(1, 9))]
        plan = packing.PackingPlan(Counter(items), capacity)
        assert plan.sequences <= fewest(items, capacity) * 11 / 9 + 1 and sum(plan.left.values()) == 0


def test_packed_pieces_fill_sequences_without_gaps(documents):
    rows = [(i, t) for i, t in enumerate([*made_up_texts(60), None, "word " * 9000])]
    got = packing.pack_documents(documents(rows), tokenizer_file("word_bpe_49k.json")).collect()
    library, sequences = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json")), defaultdict(list)
    for r in got:
        ids = np.array([*library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 and r.start == 2048 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048
    assert packing.pack_documents(documents([]), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_shards_are_level_and_keep_equal_texts_together(documents):
    draw = random.Random(3)
    rows = [(i, "x" * draw.randint(0, 900)) for i in range(600)] + [(900 + i, "same") for i in range(200)] + [(5, None), (5, None)]
    got = sharding.shard_documents(documents(rows), 4).collect()
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(got) == len(rows) and max(loads.values()) - min(loads.values()) < 50
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    assert sharding.shard_documents(documents([]), 4).count() == 0
