"""Bounded example lists next to uncapped counts, and empty-array defaults.

Examples are gathered in the same pass as the counts: a running count
numbers the flagged rows of each group, and the aggregation collects only
rows numbered at most ``n``, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_array(element_type: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element_type))


def or_empty(c: str, element_type: T.DataType) -> Column:
    """The array column, or an empty array of the same type when NULL."""
    return F.coalesce(F.col(c), empty_array(element_type))


def series_examples(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                    specs: list[tuple[str, int, dict[str, Column | str], str, str]],
                    extra: list[Column] | None = None) -> DataFrame:
    """Counts and first examples of flagged rows of bounded per-group series.

    Each spec is ``(flag_column, n, fields, array_name, count_name)``. One
    window pass numbers the flagged rows of each group (a running count in
    ``order_cols``), and one aggregation on the same partitioning - so no
    second shuffle - counts them and gathers the first ``n`` as a sorted
    array; ``extra`` aggregates ride along. Suited to groups whose size is bounded by nature, such as one
    symbol's daily series.
    """
    running = (Window.partitionBy(*group_cols).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = df.withColumns({f"_rank_{flag}": F.sum(F.col(flag).cast("int")).over(running)
                             for flag, *_ in specs})
    aggs = list(extra or [])
    for flag, n, fields, name, count_name in specs:
        element = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])
        aggs.append(F.count_if(flag).alias(count_name))
        aggs.append(F.array_sort(F.collect_list(
            F.when(F.col(flag) & (F.col(f"_rank_{flag}") <= n), element))).alias(name))
    return ranked.groupBy(*group_cols).agg(*aggs)


def first_in_series(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                    flag: str, n: int, fields: dict[str, Column | str], name: str,
                    count_name: str) -> DataFrame:
    """``series_examples`` for one flag."""
    return series_examples(df, group_cols, order_cols, [(flag, n, fields, name, count_name)])
