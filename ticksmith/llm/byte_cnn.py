"""A small byte-level convolutional network, trained and applied in numpy.

Bytes of a fixed-length window are embedded and convolved with filters of several
widths. Each filter's strongest response in the window goes to a softmax over classes.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, types as T

EMBEDDING = 4
WIDTHS = (3, 4, 6)
FILTERS = 8
STRIDE = 2


def windows(data: bytes, length: int, step: int) -> np.ndarray:
    """Windows over every byte of a text, the last one flush with its end.

    A shorter text is one window filled up with zero bytes.
    """
    codes = np.frombuffer(data, np.uint8)
    if len(codes) <= length:
        return np.pad(codes, (0, length - len(codes)))[None]
    starts = np.append(np.arange(0, len(codes) - length, step), len(codes) - length)
    return np.lib.stride_tricks.sliding_window_view(codes, length)[starts]


def some_windows(data: bytes, length: int, step: int, most: int) -> np.ndarray:
    """At most ``most`` windows from all over a text, the same ones whenever the text is equal."""
    found = windows(data, length, step)
    if len(found) <= most:
        return found
    return found[np.sort(np.random.default_rng(crc32(data)).choice(len(found), most, replace=False))]


def sample_windows(texts: DataFrame, length: int, step: int, most: int) -> list[Row]:
    """Rows of ``texts`` with their column text turned into ``windows``, the bytes of some windows."""
    at, kept = texts.columns.index("text"), texts.drop("text").schema.fields
    names = [field.name for field in kept]

    def run(batches):
        for batch in batches:
            chosen = [some_windows((text.as_py() or "").encode(), length, step, most).tobytes()
                      for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], *batch.columns[at + 1:], pa.array(chosen, pa.binary())], [*names, "windows"])

    return texts.mapInArrow(run, T.StructType([*kept, T.StructField("windows", T.BinaryType())])).collect()


def unpacked(row: Row, length: int) -> np.ndarray:
    return np.frombuffer(row.windows, np.uint8).reshape(-1, length)


@dataclass
class ByteCnn:
    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def _patches(self, batch: np.ndarray) -> np.ndarray:
        """Embedded bytes under each filter position: (window, position, width * embedding)."""
        embedded = self.embedding.take(batch, axis=0).reshape(len(batch), -1)
        return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(
            embedded, max(WIDTHS) * EMBEDDING, axis=1)[:, ::STRIDE * EMBEDDING])

    def _pooled(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        responses = patches @ self.filters
        where = responses.argmax(axis=1)
        best = np.take_along_axis(responses, where[:, None], axis=1)[:, 0]
        return np.maximum(best + self.offsets, 0), where

    def log_odds(self, batch: np.ndarray, size: int = 16) -> np.ndarray:
        """Log-probability of each class for each window."""
        found = []
        for start in range(0, len(batch), size):
            responses = self._patches(batch[start:start + size]) @ self.filters
            pooled = np.maximum(responses.max(axis=1) + self.offsets, 0)
            found.append(pooled @ self.dense + self.bias)
        return _log_softmax(np.concatenate(found))


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def _filter_mask() -> np.ndarray:
    """Filters of all widths lie in one matrix; the shorter ones end in zeros."""
    mask = np.zeros((max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)), np.float32)
    for k, width in enumerate(WIDTHS):
        mask[:width * EMBEDDING, k * FILTERS:(k + 1) * FILTERS] = 1
    return mask


def train(batch: np.ndarray, labels: np.ndarray, classes: int, epochs: int = 6, seed: int = 11,
          size: int = 64, rate: float = 0.004) -> ByteCnn:
    """Fit the network to labelled windows by Adam on the cross-entropy."""
    random = np.random.default_rng(seed)
    mask = _filter_mask()
    draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
    net = ByteCnn(draw(256, EMBEDDING, scale=0.5), draw(*mask.shape, scale=0.25) * mask,
                  np.zeros(mask.shape[1], np.float32), draw(mask.shape[1], classes, scale=0.2),
                  np.zeros(classes, np.float32))
    names = ("embedding", "filters", "offsets", "dense", "bias")
    first, second = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(batch))
        for start in range(0, len(order), size):
            chosen = order[start:start + size]
            part, step = batch[chosen], step + 1
            patches = net._patches(part)
            pooled, where = net._pooled(patches)
            error = np.exp(_log_softmax(pooled @ net.dense + net.bias))
            error[np.arange(len(part)), labels[chosen]] -= 1
            error /= len(part)
            back = (error @ net.dense.T) * (pooled > 0)
            rows = np.arange(len(part))[:, None]
            used = patches[rows, where]
            slopes = {"dense": pooled.T @ error, "bias": error.sum(0), "offsets": back.sum(0),
                      "filters": np.einsum("nfk,nf->kf", used, back) * mask}
            under = (back[:, :, None] * net.filters.T).reshape(-1, EMBEDDING)
            spread = np.lib.stride_tricks.sliding_window_view(part, max(WIDTHS), axis=1)[:, ::STRIDE]
            slopes["embedding"] = np.zeros_like(net.embedding)
            np.add.at(slopes["embedding"], spread[rows, where].reshape(-1), under)
            for name in names:
                first[name] += 0.1 * (slopes[name] - first[name])
                second[name] += 0.001 * (slopes[name] ** 2 - second[name])
                change = first[name] / (1 - 0.9 ** step) / (
                    np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
                setattr(net, name, (getattr(net, name) - rate * change).astype(np.float32))
    return net
