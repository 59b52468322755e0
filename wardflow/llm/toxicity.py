"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained on labelled texts: one on the words that are typical of toxic
texts, one on ordinary words. A window of one word slides over a text. The bytes that the toxic dictionary
saves over the ordinary one, per byte of the word, are its score; the highest one is the text's. A logistic
curve, fitted to texts that the dictionaries have not seen, turns it into a score from 0 to 1.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage_table
from .common import kept_by_worker, read_table, whole_text
from .quality import labelled_texts, logistic_curve, score_texts, scorer

#: Labelled texts to learn from, at most. They stay on the executors.
TRAINING_ROWS = 12_000
#: Bytes of a dictionary, at most.
DICTIONARY_BYTES = 30_000
#: How much more often than chance a word must stand in toxic texts, as a log-likelihood.
EVIDENCE = 15.0
#: Both dictionaries end with this opening of every window, which makes zstandard compress even a
#: single short word; it does not search the last bytes of its input, hence the closing.
OPENING, CLOSING = b"\n\x01\x02\x03\x04\x05\x06\x07\x080123456789ABCDEFGHIJKLMN\n", b" \n~~~~~~~~"
MARKS = string.punctuation
CACHE_WORDS = 500_000


class WindowSavings:
    """What the toxic dictionary saves over the ordinary one, word by word."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = self._compressor(toxic), self._compressor(ordinary)
        self.known: dict[str, float] = {}

    @staticmethod
    def _compressor(words: bytes) -> zstandard.ZstdCompressor:
        how = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(b" " + words + b" " + OPENING, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=how)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=how)

    def _saving(self, word: str) -> float:
        data = word.strip(MARKS).encode()
        window = OPENING + b" " + data + CLOSING
        return (len(self.ordinary.compress(window)) - len(self.toxic.compress(window))) / (len(data) + 1)

    def highest(self, text: str) -> float:
        """The largest saving of any word of the whole text; 0 without words."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        words, known = set(text.lower().split()), self.known
        for word in words.difference(known):
            known[word] = self._saving(word)
        return max(map(known.__getitem__, words), default=0.0)


@dataclass
class CompressionClassifier:
    toxic: bytes
    ordinary: bytes
    slope: float
    shift: float

    def score(self, text: str) -> float:
        margin = self.slope * kept_by_worker(WindowSavings, self.toxic, self.ordinary).highest(text) + self.shift
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _followed(batches):
    """Each word of a text with the word before it, lower-case; the first word follows the empty one."""
    for batch in batches:
        for text, y in zip(batch.column("text").to_pylist(), batch.column("y").to_pylist(), strict=True):
            words = text.lower().split()
            pairs = sorted(set(zip(words, ["", *words])))
            if pairs:
                word, before = zip(*pairs)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(before), pa.array([y] * len(pairs), pa.int32())], ["word", "before", "y"])


def train_dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary, the most telling words last, from rows ``text, y``.

    A word counts once for each word that it follows, so copies of a text do not make its words typical. Spark
    counts; only the words that make the dictionaries reach the driver.
    """
    pairs = sample.select("text", "y").mapInArrow(_followed, "word string, before string, y int").distinct()
    counts = pairs.groupBy("word").agg(F.count_if(F.col("y") == 1).alias("toxic"), F.count_if(F.col("y") == 0).alias("ordinary"))
    counts = stage_table(sample.sparkSession, counts, "word-counts")
    toxic, ordinary = (max(1, n or 0) for n in counts.agg(F.sum("toxic"), F.sum("ordinary")).first())
    ratio = F.col("toxic") / toxic / ((F.col("ordinary") + 1) / ordinary)
    evidence = F.col("toxic") * F.log(ratio)
    telling = counts.where((F.col("toxic") > 0) & (ratio > 3) & (evidence >= EVIDENCE)).orderBy(evidence.desc(), F.desc("word"))
    common = counts.where("ordinary > 0").orderBy(F.desc("ordinary"), F.desc("word"))
    # More words than a dictionary has bytes cannot matter.
    lists = ([r.word for r in reversed(words.select("word").limit(n).collect())] for words, n in ((telling, DICTIONARY_BYTES), (common, 5000)))
    return tuple(" ".join(words).encode()[-DICTIONARY_BYTES:] for words in lists)


def fit(sample: DataFrame) -> CompressionClassifier:
    """Train on rows ``doc_id, text, y``: the dictionaries on three quarters of each class, the curve on the rest. A class
    of fewer than four texts serves for both. With one class only, every text scores for it.

    ``sample`` is read several times; pass a written table. No text reaches the driver.
    """
    place = F.row_number().over(Window.partitionBy("y").orderBy("doc_id"))
    size = F.count("*").over(Window.partitionBy("y"))
    dealt = sample.select("text", "y", (place % 4 == 1).alias("rest"), (size < 4).alias("few"))
    classes = {r.y for r in sample.select("y").distinct().collect()}
    if len(classes) < 2:
        return CompressionClassifier(b"", b"", 0.0, 5.0 if 1 in classes else -5.0)
    toxic, ordinary = train_dictionaries(dealt.where("few or not rest"))

    @F.pandas_udf("double")
    def highest(texts: pd.Series) -> pd.Series:
        return texts.map(kept_by_worker(WindowSavings, toxic, ordinary).highest).astype(float)

    found = dealt.where("few or rest").select("y", highest("text").alias("saving")).collect()  # two numbers a text
    return CompressionClassifier(toxic, ordinary, *logistic_curve(np.array([r.saving for r in found]), np.array([r.y for r in found])))


def classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> CompressionClassifier:
    """Learn from the ``toxic`` labels of at most ``rows`` documents outside the held-out fifth."""
    return fit(stage_table(docs.sparkSession, labelled_texts(docs, labels, "toxic", rows), "toxic-labels"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    score = scorer(docs.sparkSession, classifier(docs, labels, rows))
    return docs.where(score(whole_text()) < threshold)


def toxicity_scores(spark: SparkSession, location: str, threshold: float = 0.5, rows: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity of every whole document."""
    docs = read_table(spark, location, "documents")
    return score_texts(docs, classifier(docs, read_table(spark, location, "labels"), rows), threshold)
