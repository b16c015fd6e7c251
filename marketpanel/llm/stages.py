"""Intermediate tables in the cluster's shared folder.

Jobs with several passes over the same rows write them once as Parquet and read
them back. That cuts the plan, and a lost executor costs one task, not the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketpanel.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new Parquet folder under the shared folder."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
