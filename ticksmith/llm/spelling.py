"""Group spelling variants: words one inserted, deleted or replaced letter apart."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ticksmith.llm.shared_store import saved

#: Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8, after A-Z were lower-cased.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_LOWER = bytes(range(256)).lower()
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Words that share half of their letters are compared in tiles of so many.
TILE_WORDS = 8192


def count_words(documents: DataFrame, least_letters: int, damage_every: int = 0) -> DataFrame:
    """Number of occurrences ``n`` of every word of at least ``least_letters`` code points.

    Reads doc_id and text; a null text has no words, a null id reads as an empty one, and
    repeated rows count repeatedly. With ``damage_every``, known misspellings are planted: a
    word loses one letter in every document where that number divides the crc32 of
    ``<doc_id>:<word>``.
    """
    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                           "n": pa.array(counts.values(), pa.int64())})

    def run(batches):
        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                runs = Counter(_RUN.findall((text.as_py() or "").encode().translate(_LOWER)))
                start = crc32(f"{doc_id.as_py() if doc_id.is_valid else ''}:".encode())
                for word, n in runs.items():
                    if len(word) < least_letters:
                        continue
                    draw = crc32(word, start) if damage_every else 1
                    word = word.decode()
                    if damage_every and draw % damage_every == 0:
                        at = draw % len(word)
                        word = word[:at] + word[at + 1:]
                    if len(word) >= least_letters:
                        counts[word] += n
                if len(counts) >= COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return documents.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _letters(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, filled up with zeros."""
    padded = "".join(word.ljust(width, "\0") for word in words)
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _bitsets(flags: np.ndarray) -> np.ndarray:
    bits = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


def neighbours(queries: list[str], candidates: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of queries, row of candidates) that one edit separates.

    All queries have one length; candidates have the same or a letter more. For each
    position and letter there is a bitset over the candidates that hold it there. A step
    takes every query one letter on and updates, for 64 candidates a machine word, which
    agree so far (``same``), which differ by a replaced letter, and which by an inserted
    one, whose letters are read one position further.
    """
    length = len(queries[0])
    alphabet, codes = np.unique(np.concatenate([_letters(queries, length + 1), _letters(candidates, length + 1)]),
                                return_inverse=True)
    codes = codes.reshape(-1, length + 1)
    asked, held = codes[:len(queries)], codes[len(queries):]
    letters = np.arange(len(alphabet))[:, None]
    is_longer = _bitsets((held[:, length] != asked[0, length])[None])
    same = np.repeat(_bitsets(np.ones((1, len(held)), bool)), len(queries), axis=0)
    replaced, inserted = np.zeros_like(same), np.zeros_like(same)
    after = _bitsets(held[:, 0] == letters)
    for position in range(length):
        here, after = after, _bitsets(held[:, position + 1] == letters)
        agrees = here[asked[:, position]]
        inserted = (inserted | same) & after[asked[:, position]]
        replaced = replaced & agrees | same & ~agrees
        same &= agrees
    found = (inserted | same) & is_longer | replaced & ~is_longer
    rows, groups = np.nonzero(found)
    bits = np.unpackbits(found[rows, groups].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pairs, bit = np.nonzero(bits)
    return rows[pairs], groups[pairs] * 64 + bit


def _links(bucket: pa.Table) -> pa.Table:
    """Near pairs, in both directions, among the words of one bucket."""
    groups = defaultdict(lambda: ({}, {}))
    for length, word, n, asks, answers in zip(*(column.to_pylist() for column in bucket.columns[1:])):
        for role, words in zip((asks, answers), groups[length]):
            if role:
                words[word] = n
    links = set()
    for queries, candidates in groups.values():
        asking, answering = list(queries), list(candidates)
        for a in range(0, len(asking), TILE_WORDS // 8):
            for b in range(0, len(answering), TILE_WORDS):
                left, right = asking[a:a + TILE_WORDS // 8], answering[b:b + TILE_WORDS]
                for i, j in zip(*map(np.ndarray.tolist, neighbours(left, right))):
                    links.add((left[i], right[j], candidates[right[j]]))
                    links.add((right[j], left[i], queries[left[i]]))
    return pa.table(list(zip(*links)) or [[], [], []], pa.schema(
        [("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Rows (word, near, near_n) for all pairs of a vocabulary (word, n) one edit apart.

    An edit leaves one half of a word as it is, so only words with an equal first or last
    half are compared. ``length`` is that of a pair's shorter word, which asks; words of
    this and the next length answer. Halves that many words share are divided by answering
    word into tiles, which all of their asking words visit.
    """
    def halves(length, word_length):
        half = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("length"), F.lit(side).alias("side"), text.alias("half"),
                         (length == word_length).alias("asks"))
                for side, text in (("first", F.left("word", half)), ("last", F.right("word", length - half)))]

    size = F.char_length("word")
    keyed = vocabulary.select("word", "n", F.explode(F.array(*halves(size, size), *halves(size - 1, size)))
                              .alias("key")).select("word", "n", "key.*").where("length > 0")
    shared = keyed.groupBy("length", "side", "half").count().where(F.col("count") > TILE_WORDS).select(
        "length", "side", "half", F.ceil(F.col("count") / TILE_WORDS).cast("int").alias("tiles"))
    tiled = keyed.join(shared, ["length", "side", "half"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    visits = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own))
    buckets = F.lit(max(1, vocabulary.count() // (TILE_WORDS // 4)))
    rows = tiled.withColumn("tile", F.explode(visits)).select(
        F.pmod(F.xxhash64("length", "side", "half", "tile"), buckets).alias("bucket"),
        "length", "word", "n", "asks", (F.col("tile") == own).alias("answers"))
    return rows.groupBy("bucket").applyInArrow(_links, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """(word, root): the last form reached from each word of forms (word, form).

    Each form occurs ``ratio`` times as often as its word, so no path is longer than the
    logarithm of the largest count, and each round doubles the steps taken.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2.0, math.log(max(most, 2), ratio))))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = saved(reached.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")
    return reached


def spelling_variants(documents: DataFrame, least_letters: int = 6, least_n: int = 5, ratio: int = 5,
                      damage_every: int = 0) -> DataFrame:
    """Every frequent word with the form that it is probably a variant of.

    Words are counted as in ``count_words``; those with at least ``least_n`` occurrences
    form the vocabulary. ``n_near`` counts the words one edit away. ``form`` is the most
    frequent of them, ties to the first in code-point order, if it occurs at least ``ratio``
    times as often as the word, else null. ``root`` is the last word reached by following
    forms, the word itself if it has none. No documents, or none with such words, give no rows.
    """
    vocabulary = saved(count_words(documents, least_letters, damage_every).where(F.col("n") >= least_n), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    clear = -F.col("best.rank") >= ratio * F.col("n")
    known = saved(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.rank")).alias("form_n")), "near")
    most = known.agg(F.max("n")).first()[0] or 1
    roots = _roots(known.where("form is not null"), most, ratio)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
