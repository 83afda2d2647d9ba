"""Spelling variants against a comparison of all words. All texts here are made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ticksmith.llm import spelling


def _distance_is_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _plain(rows, least_letters, least_n, damage_every):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda letter: letter.group().lower(), run)
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if damage_every and draw % damage_every == 0:
                run = run[:draw % len(run)] + run[draw % len(run) + 1:]
            counts[run] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= least_letters and n >= least_n}
    near = {word: [other for other in counts if _distance_is_one(word, other)] for word in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    result = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        result.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return result


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(3)
    stems = ["letters", "lettérs", "Straßen", "abcabcabc", "aaaaaaa", "aaaaaa", "×÷×÷×÷", "short",
             "sixsix", "łettters", "overlapping" * 20]
    rows = []
    for doc_id in range(120):
        words = []
        for stem in random.choice(stems, 40, p=[.4, .1, .1, .05, .1, .05, .05, .05, .04, .03, .03]).tolist():
            at = int(random.integers(len(stem)))
            words.append([stem, stem[:at] + stem[at + 1:], stem[:at] + "e" + stem[at:], stem.upper()][
                int(random.choice(4, p=[.7, .1, .1, .1]))])
        rows.append((doc_id, "-1 ".join(words)))
    return rows + rows[:5] + [(None, "letters Letters"), (7, None), (8, ""), (9, "12 !")]


@pytest.mark.parametrize("least_letters, least_n, damage_every", [(6, 5, 7), (1, 2, 0)])
def test_variants_equal_a_comparison_of_all_words(spark, texts, least_letters, least_n, damage_every):
    documents = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, n int")
    found = spelling.spelling_variants(documents.repartition(3), least_letters, least_n, 5, damage_every).collect()
    expected = _plain(texts, least_letters, least_n, damage_every)
    assert len(expected) > 20 and any(row[1] for row in expected)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_crowded_halves_are_divided_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE_WORDS", 16)
    random = np.random.default_rng(4)
    words = sorted({"shared" + "".join(random.choice(list("abé"), 6)) for _ in range(300)})
    vocabulary = spark.createDataFrame([(word, k) for k, word in enumerate(words)], "word string, n long")
    found = {(row.word, row.near, row.near_n) for row in spelling.near_words(vocabulary).collect()}
    assert found == {(a, b, k) for a in words for k, b in enumerate(words) if _distance_is_one(a, b)}


def test_no_words_give_no_rows(spark):
    documents = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.spelling_variants(documents).count() == 0
    assert spelling.spelling_variants(documents.limit(0)).count() == 0
