"""Near-duplicate groups by a MinHash LSH forest.

Each text becomes a set of word windows and a MinHash signature. The forest sorts the
signatures in several orders, each of which starts at another value. The texts next to a text in an
order are those with the longest common prefix. Two passes keep the work near linear:

1. In each order, every text looks outwards from its place until it has seen enough texts and the common
   prefix gets shorter. So the depth adapts to each region: crowded ones are searched at many common
   values, sparse ones down to ``depth``. The most similar text found is proposed, links are
   confirmed on the full sets and joined into groups.
2. Texts that share ``depth`` leading values but are still in different groups are then all compared,
   in the first order in which they do, so that a text whose best candidates failed keeps its other
   links. Regions beyond reach, such as those of texts around one template, are cut into blocks,
   and every pair of blocks is compared on the full sets.

In the second pass only exact bounds (set sizes, parity of hashed counts) drop a pair before its full sets are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ticksmith.llm.components import components
from ticksmith.llm.shared_store import saved
from ticksmith.llm.words import mix, shingle_set

SIGNATURE = 64
PARITY_BITS = 1024
#: Shingles in a block of a large region, and texts of a block that are compared at once.
BLOCK_SHINGLES, TILE = 1 << 20, 1024


@dataclass(frozen=True)
class Forest:
    """``orders`` sorted orders; texts of a region share ``depth`` leading values.

    A pair with similarity s shares a region in some order with probability
    1 - (1 - s**depth)**orders: 0.99998 at 0.75. ``reach`` is how far along an order
    texts are compared; regions with more texts than that are compared in blocks.
    ``neighbours`` is how many texts on each side of its place a text sees at least.
    """

    shingle_words: int = 5
    percent: int = 75
    orders: int = 20
    depth: int = 3
    reach: int = 1024
    neighbours: int = 16


_FACTORS, _OFFSETS = np.random.default_rng(7).integers(
    1, 1 << 32, (2, SIGNATURE, 1), dtype=np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of 64 hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        hashed = _FACTORS * values[start:start + 1024] + _OFFSETS
        lowest = np.minimum(lowest, hashed.min(axis=1))
    return mix(lowest.astype(np.uint64) + (np.arange(SIGNATURE, dtype=np.uint64) << np.uint64(32))
               ).astype(np.uint32)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Per hash bucket, whether it holds an odd number of shingles.

    Buckets in which two texts differ are at most as many as the shingles in just one.
    """
    counts = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64),
                         minlength=PARITY_BITS)
    return np.packbits(counts.astype(np.uint8) & 1)


def _prints(documents: DataFrame, forest: Forest) -> DataFrame:
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                shingles = shingle_set(text.as_py(), forest.shingle_words)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             signature(shingles).astype(">u4").tobytes(),
                             parity(shingles).tobytes()) if len(shingles) else (0, None, None, None))
            sizes, digests, signatures, parities = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(parities, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature", "parity"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, digest binary, "
                                     "signature binary, parity binary")


def _forest_rows(texts: DataFrame, forest: Forest) -> DataFrame:
    """One row per text and order in which another text shares its region."""
    placed = texts.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(forest.orders - 1)))
                          .alias("order"), "signature").withColumn(
        "region", F.xxhash64("order", F.expr(
            f"substring(signature, {4 * forest.depth} * order + 1, {4 * forest.depth})")))
    placed = placed.select("doc_id", "order", "region")
    shared = placed.groupBy("region").agg(F.count("*").alias("region_size")).where("region_size > 1")
    return placed.join(shared, "region").join(texts, "doc_id")


def _agreeing(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which signature values each pair has in common."""
    return rows["signature"][left] == rows["signature"][right]


def _within_bounds(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """False for pairs that differ in too many shingles to be links."""
    sizes = rows["n_shingles"]
    # With difference d and total size t, similarity is (t - d) / (t + d).
    most = (sizes[left] + sizes[right]) * (100 - percent) / (100 + percent)
    odd = np.bitwise_count(rows["parity"][left] ^ rows["parity"][right]).sum(1, dtype=np.int64)
    return np.maximum(odd, np.abs(sizes[left] - sizes[right])) <= most


def _sliding(batches, columns: tuple[str, ...], reach: int):
    """Sorted rows as arrays, each batch after the last ``reach`` rows before it, whose number comes along."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in columns}
        for name, kind in (("signature", np.uint32), ("parity", np.uint64)):
            new[name] = np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, -1)
        old = len(kept["doc_id"]) if kept else 0
        rows = {name: np.concatenate([kept[name], new[name]]) for name in new} if kept else new
        yield rows, old
        kept = {name: values[-reach:] for name, values in rows.items()}


def prefix_neighbours(signatures: np.ndarray, orders: np.ndarray, forest: Forest):
    """Pairs (left, right) of sorted rows that lie within the depth that one of the two searches.

    A row passes at least ``neighbours`` rows on each side, and then all others with the common prefix
    of the last one; rows with fewer than ``depth`` common leading values are never paired.
    """
    equal = np.append(signatures[1:] == signatures[:-1], np.zeros((len(signatures) - 1, 1), bool), axis=1)
    common = np.where(orders[1:] == orders[:-1], equal.argmin(axis=1), 0)
    # prefix[k] is what rows k and k + step have in common, the least of all steps between them.
    prefix = common
    rightwards = leftwards = np.ones(len(signatures), bool)
    for step in range(1, min(forest.reach, len(signatures) - 1) + 1):
        if step > 1:
            longer, prefix = prefix, np.minimum(prefix[:-1], common[step - 1:])
            if step > forest.neighbours:
                rightwards, leftwards = rightwards.copy(), leftwards.copy()
                rightwards[:-step] &= prefix == longer[:-1]
                leftwards[step:] &= prefix == longer[1:]
        left = np.flatnonzero((prefix >= forest.depth) & (rightwards[:-step] | leftwards[step:]))
        if not len(left):
            return
        yield left, left + step


def _nearest(forest: Forest):
    """Each row's most similar text among those with the longest common prefixes."""
    share = forest.percent / 100
    # Less similar texts aren't worth proposing: the second pass compares them.
    least = SIGNATURE * share - 4.5 * np.sqrt(SIGNATURE * share * (1 - share))

    def run(batches):
        for rows, _ in _sliding(batches, ("doc_id", "order", "n_shingles"), forest.reach):
            best = np.full(len(rows["doc_id"]), least)
            partner = np.full(len(best), -1)
            for left, right in prefix_neighbours(rows["signature"], rows["order"], forest):
                agree = _agreeing(rows, left, right).sum(1, dtype=np.int64)
                agree[~_within_bounds(rows, left, right, forest.percent)] = 0
                for one, other in ((right, left), (left, right)):
                    better = agree > best[one]
                    best[one[better]], partner[one[better]] = agree[better], other[better]
            found = np.flatnonzero(partner >= 0)
            yield _pair_batch(rows["doc_id"][found], rows["doc_id"][partner[found]])

    return run


def _all_pairs(forest: Forest):
    """Pairs of different groups within each region, each in the first order in which the two share one."""
    def run(batches):
        for rows, old in _sliding(batches, ("doc_id", "region", "order", "n_shingles", "root"), forest.reach):
            count = len(rows["doc_id"])
            for step in range(1, min(forest.reach, count - 1) + 1):
                right = np.arange(max(step, old), count)
                right = right[rows["region"][right] == rows["region"][right - step]]
                if not len(right):
                    break
                right = right[rows["root"][right] != rows["root"][right - step]]
                right = right[_within_bounds(rows, right, right - step, forest.percent)]
                if len(right):
                    prefixes = _agreeing(rows, right, right - step)[:, :forest.orders * forest.depth]
                    first = prefixes.reshape(len(right), forest.orders, forest.depth).all(2).argmax(1)
                    right = right[first == rows["order"][right]]
                    yield _pair_batch(rows["doc_id"][right], rows["doc_id"][right - step])

    return run


def _pair_batch(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(one, other), pa.int64()),
                                       pa.array(np.minimum(one, other), pa.int64())], ["a", "b"])


def _proposed(rows: DataFrame, forest: Forest) -> DataFrame:
    """Pairs found in the sorted orders; order k starts at the first value of its regions."""
    start = 4 * forest.depth
    turned = F.expr(f"concat(substring(signature, {start} * order + 1), substring(signature, 1, {start} * order))")
    ordered = rows.select("doc_id", "order", "n_shingles", turned.alias("signature"), "parity")
    return ordered.repartitionByRange("order", "signature", "doc_id").sortWithinPartitions(
        "order", "signature", "doc_id").mapInArrow(_nearest(forest), "a long, b long").where("a <> b").distinct()


def _remaining(rows: DataFrame, forest: Forest) -> DataFrame:
    """All pairs of different groups that share a region within reach."""
    return rows.select("doc_id", "region", "order", "n_shingles", "root", "signature", "parity").repartition(
        "region").sortWithinPartitions("region", "doc_id").mapInArrow(
        _all_pairs(forest), "a long, b long").where("a <> b").distinct()


def _full_sets(documents: DataFrame, wanted: DataFrame, forest: Forest) -> DataFrame:
    def sets(batches):
        for batch in batches:
            found = [shingle_set(text.as_py(), forest.shingle_words).tobytes()
                     for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                             ["doc_id", "shingles"])

    return saved(documents.join(wanted, "doc_id", "left_semi").select("doc_id", "text")
                 .mapInArrow(sets, "doc_id long, shingles binary"), "shingle-sets")


def _confirmed(pairs: DataFrame, documents: DataFrame, forest: Forest) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    def check(batches):
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= forest.percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full = _full_sets(documents, wanted, forest)
    return (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(check, "a long, b long"))


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each text of one list shares with each text of the other."""
    sides = [(np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(text) for text in texts]))
             for texts in (left, right)]
    if left is right:
        shared, texts_with = np.unique(sides[0][0], return_counts=True)
        shared = shared[texts_with > 1]
    else:
        shared = np.intersect1d(sides[0][0], sides[1][0])
    placed = []
    for values, owner in sides:
        at = np.searchsorted(shared, values)
        known = at < len(shared)
        known[known] = shared[at[known]] == values[known]
        placed.append((owner[known], at[known]))
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 4096):
        has = []
        for texts, (owner, at) in zip((left, right), placed):
            here = (at >= start) & (at < start + 4096)
            has.append(np.zeros((len(texts), min(4096, len(shared) - start)), np.float32))
            has[-1][owner[here], at[here] - start] = 1
        common += has[0] @ has[1].T
    return common.astype(np.int64)


def _block_links(percent: int):
    """Pairs of groups with a link between the texts of two blocks, or within one block."""

    def run(table: pa.Table) -> pa.Table:
        roots = table.column("root").to_numpy()
        texts = [np.frombuffer(value.as_buffer(), np.uint64) for value in table.column("shingles")]
        sizes = np.array([len(text) for text in texts])
        first = table.column("first").to_numpy()
        alone = first.all()
        tiles = [[(rows[k:k + TILE], [texts[row] for row in rows[k:k + TILE]])
                  for k in range(0, len(rows), TILE)] for rows in (np.flatnonzero(first), np.flatnonzero(~first))]
        found = [np.empty((0, 2), np.int64)]
        for place, (one, left) in enumerate(tiles[0]):
            for other, right in tiles[0][place:] if alone else tiles[1]:
                apart = roots[one][:, None] != roots[other]
                if apart.any():
                    common = _common(left, right)
                    total = sizes[one][:, None] + sizes[other]
                    i, j = np.nonzero(apart & (100 * common >= percent * (total - common)))
                    found.append(np.unique(np.sort(np.stack([roots[one][i], roots[other][j]], 1)), axis=0))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 1], "b": pairs[:, 0]})

    return run


def _crowded_links(rows: DataFrame, documents: DataFrame, forest: Forest) -> DataFrame:
    """Links between the groups of each region, from every two texts of different groups.

    A group that fills blocks of its own is not compared with itself.
    """
    mixed = rows.groupBy("region").agg((F.min("root") < F.max("root")).alias("mixed")).where("mixed")
    rows = saved(rows.join(mixed, "region", "left_semi").select("region", "doc_id", "root", "n_shingles"),
                 "crowded")
    groups = rows.groupBy("region", "root").agg(F.sum("n_shingles").alias("amount")).withColumn(
        "owner", F.when(F.col("amount") >= BLOCK_SHINGLES, F.col("root").cast("string")).otherwise(""))
    parts = groups.groupBy("region", "owner").agg(
        F.ceil(F.sum("amount") / BLOCK_SHINGLES).cast("int").alias("parts"))
    sized = groups.select("region", "root", "owner").join(parts, ["region", "owner"])
    placed = rows.join(sized, ["region", "root"]).select("region", "doc_id", "root", F.concat_ws(
        ":", "owner", F.pmod(F.xxhash64("doc_id"), "parts")).alias("block"))
    blocks = parts.select("region", "owner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(
        "part")).select("region", "owner", F.concat_ws(":", "owner", "part").alias("block"))
    pairs = blocks.toDF("region", "owner", "one").join(
        blocks.toDF("region", "other_owner", "other"), "region").where(
        "one <= other and (owner <> other_owner or owner = '')").select(
        "region", "one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))
    compared = placed.join(pairs, ["region", "block"]).withColumn("first", F.expr("block = one"))
    full = _full_sets(documents, rows.select("doc_id").distinct(), forest)
    return compared.join(full, "doc_id").select(
        "region", "one", "other", "root", "first", "shingles").groupBy("region", "one", "other").applyInArrow(
        _block_links(forest.percent), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Group documents (doc_id, text) whose texts are alike, over chains of links.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable) and kept (whether
    that is the document itself), one row per input row. Texts without words, null ones
    included, form groups of their own with no shingles. Rows sharing a doc_id count as
    one document. Rows without doc_id can't be referred to: they are kept and have no group.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    prints = saved(_prints(documents, forest), "prints")
    texts = saved(prints.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "signature", "parity")).alias("first")).select(
        "digest", "first.*"), "texts")
    rows = saved(_forest_rows(texts.drop("digest"), forest), "forest")
    known = documents.join(texts.select("doc_id"), "doc_id", "left_semi")
    tried = saved(_proposed(rows, forest), "nearest")
    links = saved(_confirmed(tried, known, forest), "links")
    groups = components(links)
    placed = rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id"))
    crowded = F.col("region_size") > forest.reach + 1
    rest = saved(_remaining(placed.where(~crowded), forest).join(tried, ["a", "b"], "left_anti"), "others")
    more = saved(_confirmed(rest, known, forest), "links")
    if not rows.where(crowded).isEmpty():
        more = more.unionByName(saved(_crowded_links(placed.where(crowded), known, forest), "links"))
    if not more.isEmpty():
        groups = components(groups.toDF("a", "b").unionByName(more))
    by_digest = texts.select("digest", F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root"))
    component = F.coalesce("root", "doc_id")
    return prints.select("doc_id", "n_shingles", "digest").join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
