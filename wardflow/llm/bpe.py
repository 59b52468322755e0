"""Byte-pair encoding by rank-synchronous array merging, and token counts of whole corpora.

Pre-tokens of a batch lie end to end in one array of symbols. In every step each pre-token finds its
adjacent pair of lowest rank, and all occurrences of it in all pre-tokens merge at once; a pre-token
without a mergeable pair leaves the arrays. A vocabulary's pairs only ever form symbols of later
ranks, so the steps give what merging one pair at a time gives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, tokenizer_file, whole_text

NO_PAIR = np.iinfo(np.int32).max
#: How byte-level vocabularies split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of a worker's word cache; it starts anew beyond that, which bounds its memory.
CACHE_WORDS = 1_000_000


def printable_bytes() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if it is printable
    Latin-1, else the next unused code point from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class PairMerger:
    """The merge table of a ``tokenizers`` BPE file, applied to many pre-tokens at once."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        cut = len(suffix)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[(a[:-cut] if cut and a.endswith(suffix) else a) + b] for a, b in pairs], np.int32)
        chars = printable_bytes()
        self.first = np.array([vocab[c] for c in chars], np.int32)
        self.last = np.array([vocab[c + suffix] for c in chars], np.int32)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all (non-empty) pre-tokens end to end, and each one's number of tokens."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        sym, seq = self.first[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        sym[ends] = self.last[data[ends]]
        rank = np.full(len(sym), NO_PAIR, np.int32)
        inner = np.flatnonzero(seq[1:] == seq[:-1])
        rank[inner] = self._rank(sym[inner], sym[inner + 1])
        done_seq, done_sym = [], []
        while len(sym):
            starts = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
            lengths = np.diff(np.r_[starts, len(seq)])
            low = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            if (finished := low == NO_PAIR).any():
                done_seq.append(seq[finished])
                done_sym.append(sym[finished])
                going = ~finished
                sym, seq, rank, low = sym[going], seq[going], rank[going], low[going]
            at = np.flatnonzero(rank == low)
            if not len(at):
                continue
            if (touching := at[1:] - at[:-1] == 1).any():  # a pair of equal symbols overlaps itself
                index = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.r_[False, touching], 0, index))
                at = at[(index - run) % 2 == 0]
            sym[at] = self.merged[rank[at]]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            sym, seq, rank = sym[keep], seq[keep], rank[keep]
            at = at - np.arange(len(at))
            changed = np.r_[at, at[at > 0] - 1]
            rank[changed] = NO_PAIR
            changed = changed[changed < len(sym) - 1]
            changed = changed[seq[changed] == seq[changed + 1]]
            rank[changed] = self._rank(sym[changed], sym[changed + 1])
        if not done_seq:
            return np.empty(0, np.int32), sizes
        seq, sym = np.concatenate(done_seq), np.concatenate(done_sym)
        return sym[np.argsort(seq, kind="stable")], np.bincount(seq, minlength=len(words))


class TokenCounter:
    """Counts tokens of texts under a byte-level vocabulary, remembering words it has seen.

    A space followed by a visible character always opens a pre-token, so the parts between spaces
    are counted apart and their counts kept. Where white space follows a space, the text is
    split as a whole. The special strings of the vocabulary count as one token wherever they stand.
    """

    def __init__(self, spec: str):
        self.merger = PairMerger(spec)
        self.pattern = regex.compile(BYTE_LEVEL_PATTERN)
        self.specials = regex.compile("|".join(map(regex.escape, self.merger.special)) or r"(?!)")
        self.wide_space = regex.compile(r" \s")
        self.known: dict[str, int] = {}

    def _count_new(self, parts: list[str]) -> list[int]:
        words, owner, counts = [], [], np.zeros(len(parts), np.int64)
        for i, part in enumerate(parts):
            if "<" in part or not self.merger.special:
                pieces = self.specials.split(part)
                counts[i] += len(pieces) - 1
            else:
                pieces = [part]
            for piece in pieces:
                found = self.pattern.findall(piece)
                words += found
                owner += [i] * len(found)
        if words:
            _, sizes = self.merger.merge([w.encode() for w in words])
            counts += np.bincount(owner, weights=sizes, minlength=len(parts)).astype(np.int64)
        return counts.tolist()

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        split = [[t] if self.wide_space.search(t) else t.replace(" ", "\0 ").split("\0") if "\0" not in t else [t] for t in texts]
        new = list(set().union(*split).difference(self.known))
        fresh = dict(zip(new, self._count_new(new), strict=True))
        self.known.update((k, n) for k, n in fresh.items() if len(k) < 64)
        fresh = {k: n for k, n in fresh.items() if len(k) >= 64}
        known = self.known
        return [sum([known[p] if p in known else fresh[p] for p in parts]) for parts in split]


@lru_cache(maxsize=1)
def counter_for(spec: str) -> TokenCounter:
    """The worker's counter; later tasks go on with the words it knows."""
    return TokenCounter(spec)


def slices(texts: list[str], most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about ``most`` characters, at least one text each."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Bytes and tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``vocabulary`` is the content of a byte-level BPE file of the ``tokenizers`` library. One row per
    input row, repeated rows included; NULL and empty texts have no tokens. Other columns are ignored.
    The pass is narrow: no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        counter = counter_for(shared.value)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            n = [k for a, b in slices(texts) for k in counter.count(texts[a:b])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(whole_text()).cast("long").alias("n_bytes"), whole_text().alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, location: str, limit: int = 1024, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, location, "documents"), tokenizer_file(vocabulary, folder))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
