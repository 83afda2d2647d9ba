"""Importance resampling and radix ranks against plain versions. All texts here are made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticksmith.llm import radix_sort, resampling


def _features(text, widest, buckets):
    text = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [crc32(" ".join(words[k:k + n]).encode()) % buckets
                        for n in range(1, widest + 1) for k in range(len(words) - n + 1)]


def _plain(documents, target, widest, buckets):
    source = Counter(f for _, text in documents for f in _features(text, widest, buckets)[1])
    wanted = Counter(f for text in target for f in _features(text, widest, buckets)[1])
    s_all, t_all = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    rows = []
    for doc_id, text in documents:
        n_words, found = _features(text, widest, buckets)
        total = sum(math.floor(1000 * math.log((wanted[f] + 1) * s_all / ((source[f] + 1) * t_all))) for f in found)
        weight = total // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words))
    return rows


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(6)
    words = ["River", "stone", "déjà", "東京", "the", "the", "of", "x9", "THE"]
    rows = [(k - 40, ", ".join(random.choice(words, int(random.integers(1, 60))))) for k in range(400)]
    return rows + [(500, None), (501, ""), (502, "!?"), (None, "the river " * 12), (3, rows[43][1])]


@pytest.mark.parametrize("widest", [1, 3])
def test_resampling_equals_a_plain_version(spark, monkeypatch, texts, widest):
    monkeypatch.setattr(resampling, "_WORDS_AT_ONCE", 7)
    target = ["the river of stone", None, "river river"]
    documents = spark.createDataFrame([(*row, "clash") for row in texts], "doc_id long, text string, rank string")
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.resample(documents.repartition(5), benchmark, widest=widest, buckets=50).collect()
    expected = _plain(texts, target, widest, 50)
    assert Counter(row[:4] for row in expected) == Counter(tuple(row)[:4] for row in found)
    long_enough = sorted((row for row in expected if row[4] >= 20),
                         key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    drawn = sorted((row for row in found if row["rank"]), key=lambda row: row["rank"])
    assert [row["rank"] for row in drawn] == list(range(1, len(long_enough) // 10 + 1))
    assert [tuple(row)[:4] for row in drawn] == [row[:4] for row in long_enough[:len(drawn)]]


def test_resampling_of_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(documents, documents).count() == 0


def test_radix_ranks_equal_a_sort(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK_ROWS", 64)
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 5).otherwise(F.pmod(F.xxhash64("id"), F.lit(9)) - 4).alias("first"),
        (F.xxhash64("id", F.lit(2))).alias("second")).repartition(6)
    found = radix_sort.with_rank(rows, [F.col("first"), F.col("second")], "place").collect()
    assert [row[:2] for row in sorted(found, key=lambda row: row.place)] == sorted(tuple(row[:2]) for row in found)
    assert sorted(row.place for row in found) == list(range(1, 3001))
