"""Column statistics for choosing types, widths, keys and dimensions of an imported table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.casts import to_bigint, to_date
from tablewright.functions.columns import named, quote_identifiers
from tablewright.functions.text import is_placeholder, item_count, join_items

# 2**14 registers give a standard error of 0.8% in a sketch of at most 16 kB.
SKETCH_PRECISION = 14


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one (``column_name``, ``cell``) row per value. All columns must share a type."""
    column_map = F.map_from_arrays(
        F.lit(df.columns), F.expr(f"array({', '.join(quote_identifiers(df.columns))})")
    )
    return df.select(F.explode(column_map).alias("column_name", "cell"))


def aggregate_columns(
    df: DataFrame, build_metrics: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute the given aggregates in a single scan, returning one row per ``column_name``."""
    column_metrics = [build_metrics(named(name)) for name in df.columns]
    structs = [
        F.struct(F.lit(name), *metrics.values())
        for name, metrics in zip(df.columns, column_metrics)
    ]
    aggregated_df = df.agg(F.array(*structs).alias("columns"))
    return aggregated_df.select(
        F.inline("columns").alias("column_name", *column_metrics[0])
    )


def profile_multivalued_columns(df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Return each text column's count and share of multivalued cells, and maximum item count."""
    counts_df = (
        _unpivot_with_weights(df)
        .select("column_name", item_count("cell", delimiter).alias("items"))
        .groupBy("column_name")
        .agg(
            F.count("items").alias("filled_cells"),
            F.count_if(F.col("items") > 1).alias("multi_cells"),
            F.max("items").alias("max_items"),
        )
    )
    return counts_df.withColumn(
        "multi_share", F.try_divide("multi_cells", "filled_cells")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return exact null, placeholder, integer, date and distinct counts for each text column.

    Values are pre-aggregated, so each distinct string is shuffled and classified once.
    """

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    return (
        _unpivot_with_weights(df)
        .groupBy("column_name", "cell")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("column_name")
        .agg(
            F.sum("weight").alias("row_count"),
            weighted_count_if(F.isnull("cell")).alias("null_count"),
            weighted_count_if(is_placeholder(F.trim("cell"))).alias(
                "placeholder_count"
            ),
            weighted_count_if(to_bigint("cell").isNotNull()).alias("integer_count"),
            weighted_count_if(to_date("cell").isNotNull()).alias("date_count"),
            F.count("cell").alias("distinct_count"),
            F.max(F.length("cell")).alias("max_length"),
        )
    )


def collect_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's distinct values as a sorted ``value_list``, with a ``value_count``.

    Intended for low-cardinality code columns: values are deduplicated in parallel and then
    collected into a single cell.
    """
    distinct_df = _unpivot_with_weights(df).drop("weight").distinct()
    lists_df = distinct_df.groupBy("column_name").agg(
        F.sort_array(F.collect_list("cell")).alias("items")
    )
    return lists_df.select(
        "column_name",
        join_items("items").alias("value_list"),
        F.array_size("items").cast("bigint").alias("value_count"),
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's ``filled_count`` and HyperLogLog ``distinct_estimate`` in one scan."""

    def build_metrics(column: Column) -> dict[str, Column]:
        # Hash the values first: HLL sketches support few types and ignore empty strings.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        sketch = F.hll_sketch_agg(hashed, SKETCH_PRECISION)
        return {
            "filled_count": F.count(column),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    return aggregate_columns(df, build_metrics)


def find_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return each ``key_value`` whose share of the non-null values is at least ``min_support``.

    The first scan finds at most ``2 / min_support`` candidates, with no false negatives. The second
    counts only those candidates, so the long tail of rare values is never shuffled.
    """
    values_df = df.select(named(column).alias("key_value")).dropna()
    (candidates,) = values_df.freqItems(["key_value"], min_support / 2).first()
    candidate = F.when(F.col("key_value").isin(candidates), F.col("key_value"))
    counts_df = values_df.groupBy(candidate.alias("key_value")).agg(
        F.count("*").alias("count_estimate")
    )
    return (
        counts_df.agg(
            F.sum("count_estimate").alias("filled_count"),
            F.collect_list(F.struct("key_value", "count_estimate")).alias("candidates"),
        )
        .select("filled_count", F.inline("candidates"))
        .filter(
            F.isnotnull("key_value")
            & (F.try_divide("count_estimate", "filled_count") >= min_support)
        )
        .select("key_value", "filled_count", "count_estimate")
    )


def _unpivot_with_weights(df: DataFrame) -> DataFrame:
    """Unpivot with ``weight`` 1, adding a zero-weight null per column so every column appears."""
    padding_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("weight")
    )
    weighted_df = unpivot_columns(df).withColumn("weight", F.lit(1))
    return weighted_df.unionByName(padding_df, allowMissingColumns=True)
