"""Packing documents into training sequences of fixed length.

Documents are encoded, those longer than a sequence are cut, and the pieces are packed into as few
sequences as possible. Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length: that table has one row per length up to the capacity, whatever the
size of the corpus. The plan first applies the dominance reduction of Martello and Toth, which fixes
small sets of pieces that some optimal packing is certain to contain, and then packs the rest best-fit,
longest first. The n-th piece of a length then looks up its place in the plan.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import stage_table
from .bpe import PairMerger, slices
from .common import kept_by_worker, number_rows, read_table, tokenizer_file, whole_text

#: How lower-case word vocabularies split a text before merging; white space is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Entries of a worker's word cache; it starts anew beyond that, which bounds its memory.
CACHE_WORDS = 700_000
#: Characters that are encoded at once; the arrays of their new words take many times as much memory.
SLICE = 1_000_000


class WordEncoder:
    """Token ids of texts under a BPE vocabulary that drops white space, as little-endian uint32.

    No pre-token spans white space, so words are encoded once each and their ids joined. Texts with
    the vocabulary's special strings or with separator control characters go to the library whole.
    """

    def __init__(self, spec: str):
        self.merger, self.library = PairMerger(spec), Tokenizer.from_str(spec)
        self.pattern = regex.compile(WORD_PATTERN)
        self.unusual = ["\x1c", "\x1d", "\x1e", "\x1f", *self.merger.special]
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_new(self, words: list[str]) -> list[bytes]:
        normal = self.library.normalizer.normalize_str(" ".join(words)).split(" ")
        if len(normal) != len(words):
            return [self._whole(w) for w in words]
        tokens, ends = [], [0]
        for w in normal:
            if w.isascii() and w.isalpha():  # as the pattern finds it
                tokens.append(w)
            else:
                tokens += self.pattern.findall(w)
            ends.append(len(tokens))
        ids, sizes = self.merger.merge([t.encode() for t in tokens])
        last = np.r_[0, np.cumsum(sizes)][ends].tolist()
        data = ids.astype("<u4").tobytes()
        return [data[4 * a : 4 * b] for a, b in zip(last, last[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        split = [None if any([u in t for u in self.unusual]) else t.split() for t in texts]
        known = self.known
        new = list(set().union(*filter(None, split)).difference(known))
        if new:
            known.update(zip(new, self._encode_new(new), strict=True))
        found = [self._whole(t) if words is None else b"".join(map(known.__getitem__, words)) for t, words in zip(texts, split, strict=True)]
        for word in [w for w in new if len(w) >= 64]:  # long words seldom come again
            del known[word]
        return found


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian uint32). NULL and empty texts give one piece holding only ``end_id``. Repeated rows
    stay apart; other columns are ignored. No shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder = kept_by_worker(WordEncoder, shared.value)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts, SLICE):
                rows = [
                    (doc, i // capacity, i, len(part) // 4, part)
                    for doc, ids in zip(doc_ids[a:b], encoder.encode(texts[a:b]), strict=True)
                    for full in [ids + end]
                    for i in range(0, len(full) // 4, capacity)
                    for part in [full[4 * i : 4 * (i + capacity)]]
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class PackingPlan:
    """Where the n-th piece of each length goes; built from the number of pieces of each length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.sequences = capacity, Counter({s: n for s, n in counts.items() if n}), 0
        self.placed: Counter = Counter()  # pieces of a length that have a place
        self.entries: list[tuple[int, ...]] = []  # length, first piece, first sequence, pieces in each, offset
        self._reduce()
        self._best_fit()

    def _put(self, size: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        self.entries.append((size, self.placed[size], sequence, each, offset))
        self.placed[size] += pieces
        self.left[size] -= pieces

    def _fix(self, group: Counter, times: int) -> None:
        """Fill ``times`` new sequences with the same set of pieces."""
        offset = 0
        for size, each in group.items():
            self._put(size, times * each, self.sequences, each, offset)
            offset += size * each
        self.sequences += times

    def _dominant(self, size: int, sizes: list[int]) -> Counter | None:
        """A set of at most three pieces, one of them of ``size``, that dominates every other set
        with that piece: its pieces can replace theirs one for one or for several. None if unproven."""
        room = self.capacity - size
        others = self.left - Counter([size])
        smallest = [s for s in sizes[:4] for _ in range(min(3, others[s]))][:3]
        if not smallest or smallest[0] > room:
            return Counter([size])
        fits = lambda most, pool: next((s for s in reversed(sizes[: bisect.bisect_right(sizes, most)]) if pool[s] > 0), None)
        largest = fits(room, others)
        if largest == room or len(smallest) < 2 or sum(smallest[:2]) > room:
            return Counter([size, largest])
        if len(smallest) == 3 and sum(smallest) <= room:
            return None
        # At most two more pieces fit: compare the best single piece with the best pairs.
        pairs = [(a, b) for b in sizes if others[b] > 0 and (a := fits(room - b, others - Counter([b]))) and a >= b]
        if not pairs or largest >= max(a + b for a, b in pairs):
            return Counter([size, largest])
        second = fits(room - largest, others - Counter([largest]))
        return Counter([size, largest, second]) if second and second >= max(b for _, b in pairs) else None

    def _reduce(self) -> None:
        """Fix dominating sets until none is found. All copies of a set are fixed in one step."""
        found = True
        while found:
            found = False
            for size in sorted(self.left, reverse=True):
                while self.left[size] > 0 and (group := self._dominant(size, sorted(s for s, n in self.left.items() if n > 0))):
                    self._fix(group, min(self.left[s] // n for s, n in group.items()))
                    found = True
            self.left += Counter()

    def _best_fit(self) -> None:
        """Best-fit decreasing on what is left. Sequences with equal room are kept as runs, and a run
        takes as many pieces at once as best-fit would give it one by one."""
        room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, sequences)
        for size in sorted(self.left, reverse=True):
            count = self.left[size]
            for free in sorted(r for r in room if r >= size and room[r]):
                while count and room[free]:
                    count = self._fill(room, size, count, free, *room[free].pop())
            if count:
                new = -(-count // (self.capacity // size))
                self._fill(room, size, count, self.capacity, self.sequences, new)
                self.sequences += new

    def _fill(self, room: dict, size: int, count: int, free: int, first: int, sequences: int) -> int:
        """Put up to ``count`` pieces into a run of sequences; returns how many are left."""
        each = free // size
        full = min(sequences, count // each)
        if full:
            self._put(size, full * each, first, each, self.capacity - free)
            room[free - each * size].append((first, full))
            first, sequences, count = first + full, sequences - full, count - full * each
        if sequences and count:
            self._put(size, count, first, count, self.capacity - free)
            room[free - count * size].append((first, 1))
            first, sequences, count = first + 1, sequences - 1, 0
        if sequences:
            room[free].append((first, sequences))
        return count

    def arrays(self) -> np.ndarray:
        """The entries as columns, ordered by length and first piece."""
        return np.array(sorted(self.entries), np.int64).reshape(-1, 5).T


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and its place there: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is read three times;
    pass a written table. Sequences are filled from 0 without gaps. An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    shared = pieces.sparkSession.sparkContext.broadcast((PackingPlan(counts, capacity).arrays(), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        (size, first, sequence, each, offset), _ = shared.value
        length, number = length.to_numpy(), number.to_numpy()
        most = int(first.max()) + int(number.max(initial=0)) + 1
        at = np.searchsorted(size * most + first, length * most + number, side="right") - 1
        nth = number - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // each[at], "offset": offset[at] + nth % each[at] * length})

    numbered = number_rows(pieces, "length", ["doc_id", "piece"], "_number")
    return numbered.withColumn("_at", place("length", "_number")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Encode, cut and pack ``docs``; the ids themselves are left out and kept as a checksum.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, vocabulary, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stage_table(docs.sparkSession, pieces, "pieces"), capacity)


def packed_sequences(spark: SparkSession, location: str, vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, location, "documents"), tokenizer_file(vocabulary, folder))
