"""Mix sources to target weights by fitting word budgets exactly."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ticksmith.llm.shared_store import saved
from ticksmith.llm.words import WORD_PATTERN

MOST_REPEATS = 3
#: Words of a budget that are left to the exact fit.
EXACT_WORDS = 60_000


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get the weights in turn and share the sum of
    all sizes. None gets more than three times its size; what is over goes to the others
    by weight until nothing is.
    """
    order = sorted(sizes, key=lambda name: (name is None, [ord(c) for c in name or ""]))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(order)}
    given, open_sources, left = {}, list(order), float(sum(sizes.values()))
    while open_sources:
        share = left / sum(weight[name] for name in open_sources)
        full = [name for name in open_sources if share * weight[name] > MOST_REPEATS * sizes[name]]
        if not full:
            given |= {name: share * weight[name] for name in open_sources}
            break
        for name in full:
            given[name] = float(MOST_REPEATS * sizes[name])
            left -= given[name]
            open_sources.remove(name)
    return given


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each size to take so that the sizes sum up to the budget.

    Every size first gives its proportional part, and large documents fill most of the
    rest. The last words are fitted by a bounded knapsack over the documents left: bit s
    of a number says whether the sum s can be reached. If the budget can't be met, the
    largest reachable sum below it is.
    """
    counts = {size: n for size, n in counts.items() if size > 0}
    total = sum(size * n for size, n in counts.items())
    taken = {size: n * budget // total for size, n in counts.items()} if total else {}
    left = budget - sum(size * n for size, n in taken.items())
    for size in sorted(counts, reverse=True):
        if left <= EXACT_WORDS:
            break
        more = min(counts[size] - taken[size], (left - EXACT_WORDS) // size)
        taken[size] += more
        left -= more * size
    reach, steps, mask = 1, [], (1 << (left + 1)) - 1
    for size in sorted(counts):
        free, part = min(counts[size] - taken[size], left // size), 1
        while free > 0 and not reach >> left & 1:
            part = min(part, free)
            steps.append((size, part, reach))
            reach |= reach << size * part & mask
            free, part = free - part, part * 2
    at = reach.bit_length() - 1
    for size, part, before in reversed(steps):
        if not before >> at & 1:
            taken[size] += part
            at -= size * part
    return taken


def _cuts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source and size, the draw up to which documents are taken once more.

    A group of n documents is first divided by draw into about sqrt(n) parts of as many
    documents, so that no task ranks or sums up a large group.
    """
    group = ["key", "size"]
    some = rows.join(plan.where("more > 0 and more < n"), group).withColumn(
        "part", (F.col("draw") / 2.0 ** 63 * F.ceil(F.sqrt("n"))).cast("long"))
    before = Window.partitionBy(*group).orderBy("part")
    parts = some.groupBy(*group, "part", "more").count().withColumn(
        "up_to", F.sum("count").over(before)).withColumn(
        "rest", F.col("more") - F.col("up_to") + F.col("count")).where(
        "rest > 0 and rest <= count").select(*group, "part", "rest")
    ranked = some.join(parts, [*group, "part"]).withColumn(
        "place", F.row_number().over(Window.partitionBy(*group, "part").orderBy("draw")))
    return ranked.where(F.col("place") == F.col("rest")).select(*group, F.col("draw").alias("cut"))


def mix(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Add size, source_size, target, repeats and taken to documents (doc_id, text, source).

    ``size`` is a text's number of words (null: 0) and ``taken`` the words the mix takes
    from the document: its size times ``repeats`` (0 to 3). A source gives each document
    the same whole number of times, and once more a seeded choice that fills its target.
    Reruns choose alike. Null or shared ids do no harm; rows repeated in full are chosen
    together. Columns of these names are replaced. The driver sees one row per source, and a
    task one row per distinct size of a source.
    """
    documents = documents.drop("size", "source_size", "target", "repeats", "taken")
    sized = documents.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
        "__key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "__draw": F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)})
    rows = saved(sized.select(F.col("__key").alias("key"), "size", F.col("__draw").alias("draw")), "sizes")
    lengths = rows.groupBy("key", "size").agg(F.count("*").alias("n"))
    sources = {row.key[1:] if row.key else None: row.words
               for row in rows.groupBy("key").agg(F.sum("size").alias("words")).collect()}
    wanted = targets(sources)

    def fit(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        name = key[0][1:] if key[0] else None
        whole, rest = divmod(round(wanted[name]), sources[name]) if sources[name] else (0, 0)
        more = fit_budget(dict(zip(table["size"].tolist(), table["n"].tolist())), rest)
        return table.assign(whole=whole, more=table["size"].map(more).fillna(0).astype("int64"),
                            source_size=sources[name], target=float(wanted[name]))

    plan = saved(lengths.groupBy("key").applyInPandas(
        fit, "key string, size long, n long, whole long, more long, source_size long, target double"),
        "mix-plan")
    cuts = plan.join(_cuts(rows, plan), ["key", "size"], "left").select(
        F.col("key").alias("__key"), "size", "source_size", "target", "whole",
        F.when(F.col("more") == F.col("n"), F.lit((1 << 63) - 1)).otherwise(
            F.coalesce("cut", F.lit(-1))).alias("cut"))
    repeats = F.col("whole") + (F.col("__draw") <= F.col("cut")).cast("long")
    return sized.join(saved(cuts, "cuts"), ["__key", "size"]).withColumn("repeats", repeats).withColumn(
        "taken", F.col("size") * F.col("repeats")).select(
        *documents.columns, "size", "source_size", "target", "repeats", "taken")
