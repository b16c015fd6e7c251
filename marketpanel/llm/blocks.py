"""All pairs within groups, compared in blocks of bounded size.

A group may hold any share of the rows. Its rows are dealt into blocks, and each
task compares two blocks at a time in memory, so every pair of a group meets in
one place and no row per pair is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(df: DataFrame, group: str, size: str, row_id: str, block_rows: int) -> DataFrame:
    """Deal each group's rows into pairs of blocks, one pair after the other in each partition.

    Adds ``block`` (the row's own), ``low`` and ``high`` (the pair of blocks it
    is compared in). A row is repeated once for each block of its group.
    ``size`` holds the number of rows of the group.
    """
    blocks = F.ceil(F.col(size) / block_rows).cast("int")
    dealt = df.withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return dealt.drop("other", size).repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with where each begins and the last ends, from rows sorted by integer keys."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if not len(held):
            continue
        new = np.zeros(len(held), bool)
        new[0] = True
        for key in keys:
            column = held[key].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        bounds = np.flatnonzero(new)
        if len(bounds) > 1:
            yield held.slice(0, bounds[-1]).combine_chunks(), bounds
            held = held.slice(bounds[-1])
    if held is not None and len(held):
        yield held.combine_chunks(), np.array([0, len(held)])


def across(block: np.ndarray) -> np.ndarray:
    """The pairs to compare among a block pair's rows: between two blocks, or within the only one."""
    pairs = block[:, None] != block[None, :]
    return pairs if pairs.any() else ~np.eye(len(block), dtype=bool)


def spanning_pairs(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """For a symmetric link matrix: each row that others reach, with the first row of its component."""
    members, roots = [], []
    if len(linked) == 2:
        return ([1], [0]) if linked[0, 1] else (members, roots)
    free = linked.any(axis=1)
    while free.any():
        root = int(np.argmax(free))
        free[root] = False
        edge = linked[root] & free
        while edge.any():
            found = np.flatnonzero(edge)
            free[found] = False
            members += found.tolist()
            roots += [root] * len(found)
            edge = linked[found].any(axis=0) & free
    return members, roots
