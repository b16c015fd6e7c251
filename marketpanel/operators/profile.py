"""Column profiles: exact counts and sketch-based distinct estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Theta sketches with 2**14 nominal entries: exact up to 16384 distinct values,
# about 0.8% relative standard error beyond, and mergeable, so partial
# aggregates ship a bounded sketch instead of the distinct values themselves.
THETA_LG_NOM_ENTRIES = 14


def sketch_input(col, data_type) -> Column:
    """The value a theta sketch is fed. The sketch ignores empty strings, so
    text gets a one-character prefix: distinct texts stay distinct, ``''``
    counts as a value and NULL stays NULL."""
    if isinstance(data_type, T.StringType):
        return F.concat(F.lit("\u0001"), col)
    return col


def distinct_estimate(col, data_type=None) -> Column:
    """Estimated number of distinct non-null values of a column."""
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(sketch_input(col, data_type), THETA_LG_NOM_ENTRIES)
    )


def profile_columns(df: DataFrame, stage: str) -> DataFrame:
    """One row per column: stage, name, 1-based position, lower-case type name,
    non-null count and the stage's row count, from a single aggregation."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(
        F.lit(stage).alias("stage"), F.explode(F.array(*entries)).alias("e"), "__rows"
    ).select(
        "stage",
        "e.column_name",
        F.col("e.position").cast("int").alias("position"),
        "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("__rows").cast("bigint").alias("row_count"),
    )


def profile_before_after(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Profiles of the raw and the cleaned frame, stacked."""
    return profile_columns(raw, "raw").unionByName(profile_columns(clean, "clean"))


# Sketches of at most this many map tasks are merged by one intermediate task
# before the final merge, so the final single task of a whole-table profile
# receives a bounded number of partial sketches however many tasks scan.
PROFILE_FAN_IN = 512


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Per column: exact non-null count, estimated distinct non-null values and
    the row count.

    Two merge levels: each scan task's rows go to one intermediate bucket
    (by task), where counts are summed and theta sketches merged; the final
    single task then merges at most ``PROFILE_FAN_IN`` sketches per column.
    """
    fields = df.schema.fields
    bucket = F.pmod(F.spark_partition_id(), F.lit(PROFILE_FAN_IN)).alias("__bucket")
    first = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        first.append(F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}"))
        first.append(
            F.theta_sketch_agg(sketch_input(F.col(f"`{f.name}`"), f.dataType), THETA_LG_NOM_ENTRIES)
            .alias(f"__sk{i}")
        )
    partial = df.groupBy(bucket).agg(*first)
    final = [F.sum("__rows").alias("__rows")]
    for i, _ in enumerate(fields):
        final.append(F.coalesce(F.sum(f"__nn{i}"), F.lit(0)).alias(f"__nn{i}"))
        final.append(
            F.theta_sketch_estimate(F.theta_union_agg(f"__sk{i}", THETA_LG_NOM_ENTRIES)).alias(f"__de{i}")
        )
    stats = partial.agg(*final)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col(f"__de{i}").alias("distinct_estimate"),
        )
        for i, f in enumerate(fields)
    ]
    return stats.select(F.explode(F.array(*entries)).alias("e"), "__rows").select(
        "e.column_name",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("e.distinct_estimate").cast("bigint").alias("distinct_estimate"),
        F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def approx_distinct_per_day(kept: DataFrame, key: str = "papel") -> DataFrame:
    """Per day: exact row count and an estimate of distinct ``key`` values."""
    return kept.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_estimate(F.col(key), kept.schema[key].dataType).cast("bigint").alias("funds_estimate"),
    )
