"""Replacing parts of a table folder from a stream, safely across crashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketpanel.session import path_exists


def replace_partitions(
    spark: SparkSession, merged: Callable[[], DataFrame | None], path: str, partition_col: str, staging: str, batch_id: int
) -> None:
    """Replace those partitions of the folder ``path`` that a batch's merged rows belong to.

    ``merged`` gives these rows, made from the batch and the folder, or None if there are none. They
    are first written to ``staging``, marked with the batch. Spark replaces a partition by deleting
    it before the new one is moved in place, so after a crash between the two the folder can't be merged
    again. The batch that is then replayed finds its rows staged and only publishes them.

    Rows are staged partition by partition, so each published one is written by one task, not
    as a small file from every task.
    """
    own = f"{staging}/batch={batch_id}"
    if not (path_exists(spark, f"{staging}/_SUCCESS") and path_exists(spark, own)):
        rows = merged()
        if rows is None:
            return
        marked = rows.repartition(partition_col).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "static")
        marked.partitionBy("batch").parquet(staging)
    staged = spark.read.parquet(own).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    staged.partitionBy(partition_col).parquet(path)
