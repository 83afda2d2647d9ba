"""Language identification by a byte convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from ticksmith.llm.byte_cnn import ByteCnn, sample_windows, train, unpacked, windows

WINDOW = 256
#: Windows of a text, from all over it, that are learnt from.
LEARNT_WINDOWS = 8
_LETTER = regex.compile(r"\p{L}")


def fit(labelled: DataFrame, sample_rows: int = 6000,
        least_rows: int = 200) -> tuple[ByteCnn | None, list[str]]:
    """Learn the values of ``lang`` from rows (doc_id, text, lang).

    About ``sample_rows`` texts are used, chosen by a hash and thus the same ones at each run,
    each by up to ``LEARNT_WINDOWS`` windows from all over it. Each language has its share of
    them, but about ``least_rows`` or all of its texts at least, so that rare languages are
    learnt too. Rows without text or language are left out; without any labelled row there
    is no network, and every text is ``und``.
    """
    usable = labelled.where("text <> '' and lang is not null").select("doc_id", "text", "lang")
    counts = usable.groupBy("lang").count().collect()
    share = min(1.0, sample_rows / max(1, sum(row["count"] for row in counts)))
    limits = usable.sparkSession.createDataFrame(
        [(row.lang, int(min(1.0, max(share, least_rows / row["count"])) * (1 << 30))) for row in counts],
        "lang string, limit long")
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    rows = sample_windows(usable.join(F.broadcast(limits), "lang").where(place < F.col("limit")).select(
        place.alias("place"), "text", "lang"), WINDOW, WINDOW, LEARNT_WINDOWS)
    rows.sort(key=lambda row: (row.place, row.lang, row.windows))
    names = sorted({row.lang for row in rows})
    if not rows:
        return None, names
    parts = [unpacked(row, WINDOW) for row in rows]
    labels = np.repeat([names.index(row.lang) for row in rows], [len(part) for part in parts])
    return train(np.concatenate(parts), labels, len(names), epochs=4), names


def identify(documents: DataFrame, network: ByteCnn | None, names: list[str]) -> DataFrame:
    """Rows (doc_id, lang_pred, score) for rows (doc_id, text), over every whole text.

    The mean log-probability of a text's windows decides, and ``score`` is its softmax.
    A null text or one without letters is ``und`` with score 0.
    """

    def run(batches):
        for batch in batches:
            found, scores = [], []
            for value in batch.column(1):
                text = value.as_py()
                if network is None or not text or not _LETTER.search(text):
                    found.append("und")
                    scores.append(0.0)
                    continue
                mean = network.log_odds(windows(text.encode(), WINDOW, WINDOW)).mean(axis=0)
                odds = np.exp(mean - mean.max(), dtype=np.float64)
                found.append(names[int(odds.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
             "score double")
