"""Rule statistics of texts, judged by an isolation forest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ticksmith.llm.shared_store import saved
from ticksmith.llm.words import window_hashes, word_hashes

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
              "n_capitals", "n_marks"]
FEATURES = 6
_BLANK = b" \t\x0b\x0c\r"
# Which bytes count for word_chars (first bytes of characters outside blanks), n_symbols,
# n_capitals and n_marks.
_COUNTED = np.zeros((256, 4), np.int64)
_COUNTED[[c for c in range(256) if c & 0xC0 != 0x80 and c not in b" \t\n\x0b\x0c\r"], 0] = 1
_COUNTED[list(b"#*$%&|<>"), 1] = 1
_COUNTED[ord("A"):ord("Z") + 1, 2] = 1
_COUNTED[list(b"!?;:=~^_{}[]\\"), 3] = 1


def text_statistics(data: bytes) -> tuple[int, ...]:
    """The values of STATISTICS for a whole text."""
    words = word_hashes(data)
    counted = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _COUNTED
    repeated = 0
    triples = window_hashes(words, 3)
    if len(triples):
        _, place, times = np.unique(triples, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[place] > 1)
        covered = np.zeros(len(words), bool)
        for offset in range(3):
            covered[starts + offset] = True
        repeated = int(covered.sum())
    lines = [line for line in data.split(b"\n") if line.strip(_BLANK)]
    chars, symbols, capitals, marks = map(int, counted)
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated, len(lines),
            capitals, marks)


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of each whole text; a null text has none of anything."""

    def run(batches):
        for batch in batches:
            rows = [text_statistics(text.as_py() or b"") for text in batch.column(1).cast(pa.binary())]
            columns = np.array(rows, np.int64).reshape(-1, len(STATISTICS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", *STATISTICS])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in STATISTICS))


def features(statistics: dict[str, np.ndarray] | pa.RecordBatch) -> np.ndarray:
    """Length-free rates of the statistics, one row per text."""
    words, chars, symbols, copies, repeated, lines, capitals, marks = (
        np.asarray(statistics[name], np.float64) for name in STATISTICS)
    words, lines, chars_or_1 = (np.maximum(x, 1) for x in (words, lines, chars))
    rates = np.stack([np.minimum(symbols / words, 3), copies / lines, repeated / words,
                      capitals / chars_or_1, np.minimum(marks / words, 3),
                      np.minimum(chars / words, 30) / 10], axis=1)
    return np.sqrt(rates)


@dataclass
class IsolationForest:
    """Binary trees in arrays: per tree and node the feature, the split and, at leaves, the depth."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    levels: int

    def leaves(self, rows: np.ndarray):
        """The leaf of each row, tree by tree."""
        every = np.arange(len(rows))
        for feature, split in zip(self.feature, self.split):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.levels):
                inner = feature[node] >= 0
                below = rows[every, feature[node]] >= split[node]
                node = np.where(inner, 2 * node + 1 + below, node)
            yield node

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of random splits that isolate each row; anomalies need few."""
        total = np.zeros(len(rows))
        for depth, node in zip(self.depth, self.leaves(rows)):
            total += depth[node]
        return total / len(self.feature)


def _expected_depth(count: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree would isolate one of ``count`` remaining rows."""
    several = np.maximum(count, 2)
    return np.where(count < 2, 0.0, 2 * (np.log(several - 1 + 1e-9) + 0.5772156649) - 2 * (several - 1) / several)


def grow(low: np.ndarray, high: np.ndarray, trees: int = 100, levels: int = 9, seed: int = 3) -> IsolationForest:
    """Split the whole range from ``low`` to ``high`` at random places, down to the last level."""
    random = np.random.default_rng(seed)
    nodes, inner = 2 ** (levels + 1) - 1, 2 ** levels - 1
    forest = IsolationForest(np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes)), levels)
    for tree in range(trees):
        bottom, top = np.tile(low, (nodes, 1)), np.tile(high, (nodes, 1))
        for node in range(inner):
            feature = random.integers(len(low))
            split = random.uniform(bottom[node, feature], top[node, feature])
            forest.feature[tree, node], forest.split[tree, node] = feature, split
            for child in (2 * node + 1, 2 * node + 2):
                bottom[child], top[child] = bottom[node], top[node]
            top[2 * node + 1, feature] = bottom[2 * node + 2, feature] = split
    return forest


def weigh(forest: IsolationForest, counts: np.ndarray, size: int = 256) -> IsolationForest:
    """End branches where fewer than 2 of ``size`` rows are left, by the ``counts`` of all rows per tree and leaf.

    So every row counts, and path lengths don't grow with the number of rows.
    """
    held = counts.astype(np.float64)
    for node in range(2 ** forest.levels - 2, -1, -1):
        held[:, node] = held[:, 2 * node + 1] + held[:, 2 * node + 2]
    held *= np.minimum(1, size / held[:, :1])
    level = np.floor(np.log2(np.arange(1, held.shape[1] + 1)))
    return IsolationForest(np.where(held < 2, -1, forest.feature), forest.split, level + _expected_depth(held),
                           forest.levels)


#: Steps of path length by which thresholds are tried.
STEPS = 256


def fit(statistics: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float] | None:
    """Weigh the forest by all texts labelled good and choose the path length that parts them from bad.

    Every labelled document counts. The driver sees sums alone: the features' ranges, one
    count per tree and leaf, and one per step of path length. The threshold has the best
    mean of both classes' accuracy. Without labels of both kinds: None.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    rows = saved(statistics.where("n_words >= 50").join(chosen, "doc_id"), "labelled-statistics")
    names = [f"f{k}" for k in range(FEATURES)]

    def ranges(batches):
        for batch in batches:
            if batch.num_rows:
                points = features(batch)
                for edge in (points.min(axis=0), points.max(axis=0)):
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in edge], names)

    edges = rows.mapInArrow(ranges, ", ".join(f"{name} double" for name in names)).agg(
        *[F.min(name) for name in names], *[F.max(name) for name in names]).first()
    if edges[0] is None:
        return None
    grown = grow(np.array(edges[:FEATURES]), np.array(edges[FEATURES:]) + 1e-9)

    def held(batches):
        counts = np.zeros(grown.feature.shape, np.int64)
        for batch in batches:
            for tree, leaves in enumerate(grown.leaves(features(batch))):
                counts[tree] += np.bincount(leaves, minlength=counts.shape[1])
        tree, leaf = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(leaf), pa.array(counts[tree, leaf])],
                                         ["tree", "leaf", "n"])

    counts = np.zeros(grown.feature.shape, np.int64)
    for row in rows.where("quality = 1").mapInArrow(held, "tree long, leaf long, n long").groupBy(
            "tree", "leaf").agg(F.sum("n").alias("n")).collect():
        counts[row.tree, row.leaf] = row.n
    if not counts.any():
        return None
    forest = weigh(grown, counts)

    def steps(batches):
        for batch in batches:
            place = np.floor(forest.path_lengths(features(batch)) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place), batch.column("quality").cast(pa.int64())],
                                             ["step", "quality"])

    found = rows.mapInArrow(steps, "step long, quality long").groupBy("step").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).orderBy("step").collect()
    good, bad = (np.array([row[name] for row in found], np.float64) for name in ("good", "bad"))
    if not bad.any():
        return None
    # With a threshold at the start of a step, good texts from there on and bad ones before it are right.
    scores = good[::-1].cumsum()[::-1] / good.sum() + (bad.cumsum() - bad) / bad.sum()
    best = int(scores.argmax())
    before = found[best - 1].step + 1 if best else found[best].step
    return forest, (before + found[best].step) / 2 / STEPS


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """STATISTICS, base_failed, path_length and kept of each document (doc_id, text).

    Texts under 50 words, or with more than half of their words in repeated three-word
    windows, fail at once. Of the others, those whose path length is below the calibrated
    threshold are dropped. Without usable labels only the base rules decide.
    """
    measured = saved(measure(documents), "rule-statistics")
    fitted = fit(measured, labels)

    def run(batches):
        for batch in batches:
            lengths = fitted[0].path_lengths(features(batch)) if fitted else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths)],
                                             [*batch.schema.names, "path_length"])

    scored = measured.mapInArrow(run, measured.withColumn("path_length", F.lit(0.0)).schema)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    normal = F.col("path_length") >= (fitted[1] if fitted else 0.0)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & normal)
