"""Global ranks by a distributed radix sort, least significant digit first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticksmith.llm.shared_store import saved

DIGIT_BITS = 12
#: Rows of neighbouring positions that are counted together.
BLOCK_ROWS = 1 << 16
_SIGN = -(1 << 63)
_EARLIER = (Window.unboundedPreceding, -1)


def _start_positions(rows: DataFrame) -> DataFrame:
    """Number all rows from 0 in any order, by counts per identifier range."""
    marked = saved(rows.withColumn("__id", F.monotonically_increasing_id()), "unsorted")
    part = F.shiftright("__id", 33)
    starts = marked.groupBy(part.alias("__part")).agg(F.count("*").alias("n"), F.min("__id").alias("__first")).select(
        "__part", (F.coalesce(F.sum("n").over(Window.orderBy("__part").rowsBetween(*_EARLIER)), F.lit(0))
                   - F.col("__first")).alias("__shift"))
    return marked.withColumn("__part", part).join(F.broadcast(starts), "__part").withColumn(
        "__at", F.col("__id") + F.col("__shift")).drop("__part", "__id", "__shift")


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move every row to its place in the stable order by one digit.

    A row's place is the number of rows with smaller digits, of those with its digit in
    earlier blocks, and of those before it in its own block.
    """
    blocks = rows.withColumns({"__digit": digit.cast("int"), "__block": F.floor(F.col("__at") / BLOCK_ROWS)})
    counts = blocks.groupBy("__digit", "__block").agg(F.count("*").alias("n"))
    digits = counts.groupBy("__digit").agg(F.sum("n").alias("n")).select(
        "__digit", F.coalesce(F.sum("n").over(Window.orderBy("__digit").rowsBetween(*_EARLIER)), F.lit(0))
        .alias("__smaller"))  # at most 2 ** DIGIT_BITS rows
    before = F.sum("n").over(Window.partitionBy("__digit").orderBy("__block").rowsBetween(*_EARLIER))
    starts = counts.select("__digit", "__block", F.coalesce(before, F.lit(0)).alias("__before")).join(
        F.broadcast(digits), "__digit")
    within = F.row_number().over(Window.partitionBy("__digit", "__block").orderBy("__at")) - 1
    return blocks.withColumn("__within", within).join(starts, ["__digit", "__block"]).withColumn(
        "__at", F.col("__smaller") + F.col("__before") + F.col("__within")).select(*rows.columns)


def with_rank(rows: DataFrame, keys: list[Column], rank: str = "rank") -> DataFrame:
    """Add ``rank``, 1 for the first of all rows in the ascending order of 64-bit integer keys.

    The first key decides first and no key may be null. Rows equal in all keys follow each
    other in any order. Digits in which all rows agree cost nothing; any other takes one
    pass, written to the shared folder. No task sees more than a block's rows of one digit.
    """
    names = [f"__key{number}" for number in range(len(keys))]
    current = saved(_start_positions(rows.withColumns(
        {name: key.cast("long").bitwiseXOR(F.lit(_SIGN)) for name, key in zip(names, keys)})), "sort")
    varying = current.select(*[F.bit_or(name).bitwiseXOR(F.bit_and(name)) for name in names]).first()
    for name, bits in reversed(list(zip(names, varying))):
        for shift in range(0, 64, DIGIT_BITS):
            if ((bits or 0) >> shift) % (1 << DIGIT_BITS):
                digit = F.shiftrightunsigned(name, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
                current = saved(_counting_pass(current, digit), "sort")
    return current.withColumn(rank, F.col("__at") + 1).drop("__at", *names)
