"""Document quality by a byte-level convolutional network over overlapping chunks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ticksmith.llm.byte_cnn import ByteCnn, sample_windows, train, unpacked, windows

CHUNK = 512
STEP = 448
#: Chunks of a text, from all over it, that are learnt from.
LEARNT_CHUNKS = 7


@dataclass
class QualityModel:
    network: ByteCnn
    slope: float
    offset: float

    def score(self, text: str) -> float:
        """Probability of good quality from all overlapping chunks of a text."""
        chances = self.network.log_odds(windows(text.encode(), CHUNK, STEP))
        odds = float((chances[:, 1] - chances[:, 0]).mean()) * self.slope + self.offset
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from mean chunk odds to the label."""
    inputs, weights = np.stack([odds, np.ones_like(odds)], 1), np.array([1.0, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        spread = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(2)
        weights -= np.linalg.solve(
            spread, inputs.T @ (chance - labels) + 0.01 * (weights - [1.0, 0.0]))
    return float(weights[0]), float(weights[1])


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> QualityModel | None:
    """Learn ``quality`` (1 good, 0 bad) of labels (doc_id, quality) from the texts.

    At most ``sample_rows`` labelled documents are used, the same ones at each run, each
    by up to ``LEARNT_CHUNKS`` chunks from all over it. A quarter of them calibrates the probability.
    Without labels of both kinds there is no model.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select(
        "doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
    rows = sample_windows(documents.select("doc_id", "text").join(chosen, "doc_id"), CHUNK, STEP, LEARNT_CHUNKS)
    rows.sort(key=lambda row: (row.doc_id, row.windows, row.quality))
    if len({row.quality for row in rows}) < 2:
        return None
    random = np.random.default_rng(5)
    held = random.random(len(rows)) < 0.25
    parts = [unpacked(row, CHUNK) for row in rows]
    marks = np.array([row.quality for row in rows])
    used = [k for k in range(len(rows)) if not held[k]]
    network = train(np.concatenate([parts[k] for k in used]),
                    np.repeat(marks[used], [len(parts[k]) for k in used]), 2, epochs=5)
    tested = [k for k in range(len(rows)) if held[k]] or used
    odds = np.array([np.diff(network.log_odds(parts[k]), axis=1).mean() for k in tested])
    return QualityModel(network, *_calibrate(odds, marks[tested]))


def classify(documents: DataFrame, model: QualityModel | None, threshold: float = 0.3,
             text: str = "text") -> DataFrame:
    """Add score (0 to 1, higher: better) and predicted (1 from ``threshold`` on).

    Null texts score as empty ones. Without a model every text scores 0.5. Columns named
    score or predicted are replaced.
    """
    kept = documents.drop("score", "predicted")

    def run(batches):
        for batch in batches:
            scores = [model.score(value.as_py() or "") if model else 0.5
                      for value in batch.column(batch.schema.get_field_index(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])

    scored = kept.mapInArrow(run, kept.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
