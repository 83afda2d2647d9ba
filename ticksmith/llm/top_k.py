"""Exact top-k search by inner product, with distributed histogram selection.

Every candidate is scored against every query, block by block. Counts of scores per
histogram bin are summed over all blocks and show the bin that holds a query's kth score.
That bin is divided again until it holds a single value. One more pass keeps the scores
that reach it and breaks ties by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ticksmith.llm.shared_store import saved

BINS = 4096
QUERY_ROWS = 512
#: Most bytes of one block's matrix. Candidates lie in up to 64 blocks of 1,024 rows or more,
#: and in more only where blocks would grow beyond that size.
BLOCK_BYTES = 1 << 24
#: Most scores that a task holds at a time.
SCORES = 1 << 22


def quantised(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Vectors as integers floor(256 * x); those null or with null or non-finite parts go."""
    whole = F.transform(vector, lambda x: F.floor(256 * x.cast("double")))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long"), whole.alias("vector"))


def _packed(vectors: DataFrame, blocks: int, width: int, kind: type, name: str) -> DataFrame:
    """Vectors dealt to blocks: block number, ids and one matrix."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("vec_id", "ascending")])
        ids = table.column("vec_id").to_numpy()
        table = table.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[:len(ids)]))
        matrix = np.zeros((table.num_rows, width), kind)
        for k, vector in enumerate(table.column("vector")):
            values = vector.values.to_numpy(zero_copy_only=False)
            matrix[k, :len(values)] = values
        return pa.table({"block": [key[0].as_py()], "ids": [table.column("vec_id").to_pylist()],
                         "matrix": [matrix.tobytes()]},
                        pa.schema([("block", pa.int32()), ("ids", pa.list_(pa.int64())),
                                   ("matrix", pa.binary())]))

    spread = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return saved(spread.groupBy("block").applyInArrow(run, "block int, ids array<long>, matrix binary"),
                 name)


def _pairs(asked: DataFrame, state: DataFrame, candidates: DataFrame, blocks: int) -> DataFrame:
    """Each block of queries, with their present bounds, beside each of the ``blocks`` of candidates.

    Blocks of queries are repeated for every block of candidates, and Spark judges their size
    by that before the repetition. So they are shuffled: a broadcast would take them all
    through the driver.
    """
    bounds = asked.select("block", F.explode("ids").alias("query_id")).join(state, "query_id").groupBy(
        "block").agg(F.collect_list(F.struct("query_id", "low")).alias("bounds"))
    repeated = asked.join(bounds, "block").select(
        "ids", "matrix", F.col("bounds.query_id").alias("queries"), F.col("bounds.low").alias("lows"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return repeated.join(candidates.select("block", F.col("ids").alias("found_ids"),
                                           F.col("matrix").alias("found_matrix")).hint("merge"), "block")


def _scored(batch: pa.RecordBatch, width: int, kind: type, exact: type):
    """For some queries at a time: their ids and bounds, the candidates' ids and all scores.

    A query's own row scores minus infinity.
    """
    for row in range(batch.num_rows):
        read = lambda name: np.frombuffer(batch.column(name)[row].as_buffer(), kind).reshape(-1, width).astype(exact)
        asked, found = (batch.column(name)[row].values.to_numpy() for name in ("ids", "found_ids"))
        lows = dict(zip(batch.column("queries")[row].as_py(), batch.column("lows")[row].as_py()))
        low = np.array([lows[x] for x in asked.tolist()], np.float64)
        questions, answers = read("matrix"), read("found_matrix").T
        step = max(1, SCORES // len(found))
        for start in range(0, len(asked), step):
            part = slice(start, start + step)
            scores = questions[part] @ answers
            scores[asked[part, None] == found] = -np.inf
            yield asked[part], low[part], found, scores


def _reached(scores: np.ndarray, k: int) -> np.ndarray:
    """A score per row that at least k of its scores reach: the kth, or in long rows that of groups' maxima."""
    groups = scores.shape[1] // 64
    if groups >= 8 * k:
        scores = scores[:, :64 * groups].reshape(len(scores), 64, groups).max(axis=1)
    return np.partition(scores, -k, axis=1)[:, -k]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k best candidates of each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and an integer vector; a shorter vector counts as filled up
    with zeros. Equal scores go by smaller vec_id, a query's own row is no candidate, and
    with fewer than k candidates all are returned. Repeated rows count once; an id must not
    have different vectors. Vectors so long that scores could reach 2**53, beyond which
    doubles aren't exact, raise an error.
    """
    spark = candidates.sparkSession
    bounds = candidates.unionByName(queries).select(
        F.max(F.size("vector")).alias("width"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("most")).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not bounds.width:
        return spark.createDataFrame([], result)
    width, reach = bounds.width, int(bounds.most) + 1
    if reach >= 1 << 53:
        raise ValueError("vectors are too long for exact scores")
    # No partial sum of a score exceeds ``reach``, so short vectors are exact in half the bytes.
    kind, exact = (np.int16, np.float32) if reach < 1 << 24 else (np.float64, np.float64)
    rows = max(1, BLOCK_BYTES // (width * np.dtype(kind).itemsize))
    count = candidates.count()
    blocks = max(1, -(-count // rows), min(64, count // 1024))
    asked = _packed(queries, max(1, -(-queries.count() // min(rows, QUERY_ROWS))), width, kind, "queries")
    found = _packed(candidates, blocks, width, kind, "candidates")
    # Each query's kth score lies in [low, low + span); ``above`` scores lie beyond it.
    span = 1 << (2 * reach).bit_length()
    state = asked.select("block", F.explode("ids").alias("query_id")).select(
        "query_id", F.lit(-reach).alias("low"), F.lit(0).cast("long").alias("above"))
    while span > 1:
        step = max(1, span // BINS)

        def histogram(batches, span=span, step=step):
            for batch in batches:
                for ids, low, _, scores in _scored(batch, width, kind, exact):
                    # Below its own kth score a block can't hold the kth of all blocks.
                    least = low if scores.shape[1] <= k else np.maximum(low, _reached(scores, k))
                    asks, at = np.nonzero(scores >= least[:, None])
                    place = np.floor((scores[asks, at] - low[asks]) / step).astype(np.int64)
                    inside = place < span // step
                    keys, counts = np.unique(asks[inside] * BINS * 2 + place[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[keys // (BINS * 2)]), pa.array(keys % (BINS * 2)), pa.array(counts)],
                        ["query_id", "bin", "n"])

        counts = _pairs(asked, state, found, blocks).mapInArrow(
            histogram, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(
            F.sum("n").alias("n"))
        downward = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        holding = counts.join(state, "query_id").withColumn(
            "reached", F.col("above") + F.sum("n").over(downward)).where(F.col("reached") >= k).groupBy(
            "query_id").agg(F.max(F.struct("bin", "reached", "n")).alias("at"))
        # A query with fewer than k candidates keeps its bound, below all scores.
        state = saved(state.join(holding, "query_id", "left").select(
            "query_id", (F.col("low") + F.coalesce(F.col("at.bin") * step, F.lit(0))).alias("low"),
            F.coalesce(F.col("at.reached") - F.col("at.n"), "above").alias("above")), "kth-scores")
        span = step

    def reaching(batches):
        for batch in batches:
            for ids, low, found_ids, scores in _scored(batch, width, kind, exact):
                best = []
                for place in range(len(ids)):
                    hit = np.flatnonzero(scores[place] >= low[place])
                    # A block needs at most k of the ties at the kth score.
                    hit = hit[np.lexsort((found_ids[hit], -scores[place][hit]))[:k]]
                    best.append((np.full(len(hit), ids[place]), found_ids[hit], scores[place][hit]))
                asks, hits, values = map(np.concatenate, zip(*best))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asks), pa.array(hits), pa.array(values.astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    best = _pairs(asked, state, found, blocks).mapInArrow(reaching, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
