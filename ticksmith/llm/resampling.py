"""Choose documents whose words are distributed like those of target texts."""

from __future__ import annotations

import re
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ticksmith.llm.radix_sort import with_rank
from ticksmith.llm.shared_store import saved

#: Runs of digits, letters and anything beyond ASCII, after A-Z were lower-cased.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes(range(256)).lower()
_WORDS_AT_ONCE = 1 << 16


def feature_buckets(text: str | None, widest: int, buckets: int):
    """Yield the number of words and the buckets of all runs of 1 to ``widest`` words, by parts."""
    found, tail = _WORD.finditer((text or "").encode().translate(_LOWER)), []
    while words := [match.group() for match in islice(found, _WORDS_AT_ONCE)]:
        known, words = len(tail), tail + words
        checksums, features = [0] * len(words), []
        for width in range(1, widest + 1):
            space = b" " if width > 1 else b""
            checksums = [crc32(space + word, start) for word, start in zip(words[width - 1:], checksums)]
            features += checksums[max(0, known - width + 1):]
        yield len(words) - known, np.array(features, np.int64) % buckets
        tail = words[len(words) - widest + 1:] if widest > 1 else []


def count_buckets(texts: DataFrame, widest: int, buckets: int) -> np.ndarray:
    """Number of features of all texts in each bucket. The driver gets one row per bucket."""
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), widest, buckets):
                    counts += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A feature's gain by bucket: 1000 times the logarithm of how much likelier the target has it."""
    source, target = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((target + 1) * (source.sum() + len(source))
                                  / ((source + 1) * (target.sum() + len(target))))).astype(np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, widest: int) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight): the floored mean gain of each text's features."""
    shared = documents.sparkSession.sparkContext.broadcast(gain)

    def run(batches):
        table = shared.value
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for row, text in enumerate(batch.column(1)):
                for n_words, found in feature_buckets(text.as_py(), widest, len(table)):
                    sums[:, row] += n_words, len(found), table[found].sum()
            n_words, n_features, total = sums
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, T.StructType(
        [T.StructField(name, T.LongType()) for name in ("doc_id", "n_words", "n_features", "weight")]))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             widest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw a share of the documents by importance, without replacement.

    Features are the runs of 1 to ``widest`` words, hashed into buckets. ``weight`` tells how
    much likelier the ``target`` texts have a document's features than all documents do, and
    ``score`` adds a seeded Gumbel draw, so that the highest scores are a weighted sample.
    Returns doc_id, n_features, weight, score and rank for every row of ``documents``. Only
    documents of ``least_words`` or more are drawn, ``percent`` of their number, rounded
    down. ``rank`` counts from the highest score, ties to the smaller doc_id and null ids
    last; it is null for documents not drawn. Null texts have no words; repeated rows are
    drawn apart but share their score.
    """
    gain = gains(count_buckets(documents, widest, buckets), count_buckets(target, widest, buckets))
    identity = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.left(F.sha2(identity.cast("binary"), 256), F.lit(8)), 16, 10).cast("long") + 0.5) / 2.0 ** 32
    scored = saved(weigh(documents, gain, widest).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "scores")
    long_enough = F.col("n_words") >= least_words
    ranked = with_rank(scored.where(long_enough), [
        F.bitwise_not("score"), F.col("doc_id").isNull().cast("long"), F.coalesce("doc_id", F.lit(0))])
    drawn = scored.where(long_enough).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")
