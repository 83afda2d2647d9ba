"""Packing tokenised documents into sequences. All texts here are made up for the tests."""

import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticksmith.llm import packing
from ticksmith.llm.queries import PACKED_RANK_FILE, rank_path

TEXTS = [None, "", "one", "don't  stop\tme \n\n  now's ", "x\x1cy\x85z\xa0 w. .x 's !'s 't1a", "déjà vu東京。ok " * 90,
         "<|endoftext|> <|endoftext|>x", " " * 3000 + "end", "naïve… “quoted”—dash_under " * 40, "word, " * 20_000, "9" * 5000]


@pytest.fixture(scope="module")
def pieces(spark):
    rows = [(k, text, 1) for k, text in enumerate(TEXTS)] + [(2, "one", 1), (None, "no id", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int")
    return packing.cut_documents(documents, rank_path(PACKED_RANK_FILE), 64).cache()


def test_pieces_hold_the_tokenizers_ids_of_whole_texts(pieces):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = defaultdict(list)
    for row in pieces.collect():
        found[row.doc_id].append(row)
    for k, text in enumerate(TEXTS):
        if k == 2:
            continue
        rows, ids = sorted(found[k], key=lambda row: row.piece), []
        for row in rows:
            assert row.start == len(ids) and row.length == len(row.token_ids)
            assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *row.token_ids))
            ids += row.token_ids
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(row.length == 64 for row in rows[1:]) and [row.piece for row in rows] == list(range(len(rows)))
    assert len(found[2]) == 2 and len(found[None]) == 1


def _check_sequences(rows, capacity):
    """All sequences are free of gaps and overlaps and none is too long; returns their number."""
    filled = defaultdict(list)
    for row in rows:
        filled[row.sequence_id].append((row.offset, row.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(filled)


def test_sequences_are_gapless_and_as_few_as_can_be(pieces):
    rows = packing.pack(pieces.withColumnRenamed("start", "offset"), 64).collect()
    assert len(rows) == pieces.count()
    assert _check_sequences(rows, 64) == -(-sum(row.length for row in rows) // 64)


def test_plans_match_the_fewest_bins_found_by_trying_all():
    def fewest(lengths, capacity, bins=()):
        if not lengths:
            return len(bins)
        best = fewest(lengths[1:], capacity, (*bins, lengths[0]))
        for k, filled in enumerate(bins):
            if filled + lengths[0] <= capacity:
                best = min(best, fewest(lengths[1:], capacity, (*bins[:k], filled + lengths[0], *bins[k + 1:])))
        return best

    random = np.random.default_rng(5)
    for _ in range(40):
        lengths = random.integers(1, 13, 7).tolist()
        plan = packing.plan_bins(np.bincount(lengths, minlength=13), 12)
        assert sum(alike for alike, _ in plan) == fewest(lengths, 12)


def test_one_hot_length_and_no_pieces(spark):
    hot = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 7, 1 + id % 9) as length").repartition(7)
    rows = packing.pack(hot, 10).collect()
    counts = np.bincount([row.length for row in rows])
    longer_half = counts[6:].sum() + -(-counts[5] // 2)  # each longer piece takes a bin, pieces of 5 share one
    assert len(rows) == 5000 and _check_sequences(rows, 10) == longer_half
    assert packing.pack(hot.limit(0), 10).count() == 0
    with pytest.raises(ValueError):
        packing.pack(hot, 8)
