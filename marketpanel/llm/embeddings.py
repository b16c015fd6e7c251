"""Near-duplicate vectors by cosine similarity, found with a forest of random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.blocks import across, in_block_pairs, spanning_pairs, whole_groups
from marketpanel.llm.components import connected_components
from marketpanel.llm.stages import stored

# How far the halves of a split overlap on either side of the median, in standard deviations of the
# projections. These follow from the quartiles, so each half has at most three quarters of the rows.
OVERLAP = 0.2
QUARTILES_APART = 1.349
LEAF_ROWS = 64
TILE_ROWS = 1024
# The chance at which a pair just above the limit is to meet in a leaf of some tree.
RECALL = 0.99
# The smallest correlation to expect between such a pair, apart from what a label's vectors have in common.
LEAST_RELATED = 0.65


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, scaled to length 1 in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def trees_needed(n_rows: int, spread: float, least: float) -> int:
    """How many trees find a pair with a cosine of ``least`` among ``n_rows`` vectors with the chance ``RECALL``.

    ``spread`` is the variance of a projection: 1 if the vectors point anywhere, less if they share a direction. What a
    pair has in common beyond that direction decides how often a split parts it, and the number of splits how
    often it may. If nearly all vectors of a label are as close as the pair, they are joined by way of others too,
    so ``LEAST_RELATED`` is the worst case.
    """
    related = max(LEAST_RELATED, 1 - (1 - least) / max(spread, 1e-9))
    # Projections of a pair are normal with this correlation. A split parts it if one is below the overlap and one above.
    at = -OVERLAP - np.linspace(0, 8, 1001)
    beyond = np.array([math.erfc((OVERLAP - related * x) / math.sqrt(2 - 2 * related**2)) for x in at]) / 2
    parted = 2 * np.trapezoid(np.exp(-at * at / 2) * beyond, -at) / math.sqrt(2 * math.pi)
    side = math.erfc(-OVERLAP / math.sqrt(2)) / 2
    levels = math.ceil(max(0.0, math.log(max(n_rows, 1) / LEAF_ROWS)) / -math.log(side))
    stays = (1 - parted) ** levels
    return 1 if stays >= RECALL else math.ceil(math.log(1 - RECALL) / math.log(1 - stays))


def leaves(vectors: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Split rows at the median of random projections until few are left.

    Rows near a median go to both sides. Rows that no projection tells apart stay one leaf.
    """
    if len(rows) > LEAF_ROWS:
        at = vectors[rows] @ rng.standard_normal(vectors.shape[1])
        low, middle, high = np.quantile(at, [0.25, 0.5, 0.75])
        near = OVERLAP * (high - low) / QUARTILES_APART
        sides = rows[at <= middle + near], rows[at >= middle - near]
        if max(map(len, sides)) < len(rows):
            for side in sides:
                yield from leaves(vectors, side, rng)
            return
    yield rows


def reached(vectors: np.ndarray, rows: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all rows with a cosine of at least ``least``, from comparing every pair in square tiles."""
    tiles = [rows[lo : lo + TILE_ROWS] for lo in range(0, len(rows), TILE_ROWS)]
    for k, one in enumerate(tiles):
        for other in tiles[k:]:
            linked = vectors[one] @ vectors[other].T >= least
            both = one
            if other is one:
                np.fill_diagonal(linked, False)
            elif linked.any():
                left, right = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                both, across_tiles = np.concatenate([one[left], other[right]]), linked[np.ix_(left, right)]
                linked = np.zeros((len(both), len(both)), bool)
                linked[: len(left), len(left) :] = across_tiles
                linked[len(left) :, : len(left)] = across_tiles.T
            else:
                continue
            members, roots = spanning_pairs(linked)
            yield both[np.array(members, int)], both[np.array(roots, int)]


def _leaf_links(least: float, whole_labels: bool):
    """Links within the leaves of each group: of as many trees as a whole label needs, or of one tree for a part."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["node", "low", "high"]):
            ids, found = table["id"].to_numpy(), [np.zeros((0, 2), np.int64)]
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if hi - lo < 2:
                    continue
                vectors = unit_rows(table["vector"].slice(lo, hi - lo))
                rng = np.random.default_rng(abs(table["node"][lo].as_py()))
                trees = trees_needed(hi - lo, 1 - float((vectors.mean(axis=0) ** 2).sum()), least) if whole_labels else 1
                links = [np.stack(pair, axis=1) for _ in range(trees) for leaf in leaves(vectors, np.arange(hi - lo), rng) for pair in reached(vectors, leaf, least)]
                if links:
                    found.append(ids[lo + np.unique(np.concatenate(links), axis=0)])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T.copy()], names=["a", "b"])

    return read


def _count_links(least: float):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["component", "low", "high"]):
            ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
            n_links = np.zeros(len(ids), np.int64)
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                vectors = unit_rows(table["vector"].slice(lo, hi - lo))
                linked = (vectors @ vectors.T >= least) & across(block[lo:hi])
                n_links[lo:hi] = linked @ copies[lo:hi]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n_links)], names=["id", "n_links"])

    return read


def similar_vectors(
    rows: DataFrame,
    least: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    group_rows: int = 20_000,
) -> DataFrame:
    """One row per vector with its links to similar vectors of the same label.

    Two vectors are linked if their labels are equal and not null, they have equally many
    components, and their cosine is at least ``least``. Returns ``id_col``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id that links reach, itself
    included) and ``kept`` (whether the row is that one). Vectors that are null, empty
    or zero, or hold a null or non-finite component, link with nothing. Ids are
    unique integers.

    Vectors of one direction count as one node. Each tree splits the nodes of a label at medians of random projections, with some overlap, and
    only nodes in the same leaf, of at most ``LEAF_ROWS``, are compared. The number of trees grows with the label and with
    what its vectors have in common (see ``trees_needed``), so recall is alike at every size. A part with more than ``group_rows``
    nodes is split across the cluster, a smaller one within a task. The links found join components,
    in which every node's links are then counted exactly.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    all_rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), finite.alias("usable"))
    # Vectors of one direction are one node.
    largest = F.array_max(F.transform("vector", F.abs))
    direction = F.xxhash64(F.transform("vector", lambda x: F.round(x / largest, 12) + 0.0))
    usable = all_rows.where("usable and label is not null").select("id", "label", "vector", direction.alias("direction"))
    nodes = usable.groupBy("label", "direction", F.size("vector").alias("length"))
    nodes = stored(nodes.agg(F.min("id").alias("id"), F.min_by("vector", "id").alias("vector"), F.count("*").alias("copies")), "vectors")

    groups = nodes.select("id", "vector", F.xxhash64("label", "length").alias("node"))
    sizes = stored(groups.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "label_sizes")
    whole = groups.join(sizes.where(F.col("size") <= group_rows), "node")
    links = in_block_pairs(whole, "node", "size", "id", group_rows).mapInArrow(_leaf_links(least, whole_labels=True), "a long, b long")

    # Larger labels begin with one part per tree. Some projections tell how much their vectors spread.
    large = groups.join(sizes.where(F.col("size") > group_rows), "node")
    spread = sum(F.var_pop(_projection(F.lit(k))) for k in range(8)) / 8

    @F.arrow_udf("int")
    def trees(size: pa.Array, spread: pa.Array) -> pa.Array:
        return pa.array([trees_needed(n, x, least) for n, x in zip(size.to_pylist(), spread.to_pylist(), strict=True)], pa.int32())

    planted = stored(large.groupBy("node", "size").agg(spread.alias("spread")).select("node", trees("size", "spread").alias("trees")), "trees")
    parts = groups.join(planted.withColumn("tree", F.explode(F.sequence(F.lit(1), "trees"))), "node")
    parts = parts.select("id", "vector", F.xxhash64("node", "tree").alias("node"))
    while not planted.isEmpty():
        sizes = stored(parts.groupBy("node").agg(F.count("*").alias("size")), "part_sizes")
        small = parts.join(sizes.where((F.col("size") > 1) & (F.col("size") <= group_rows)), "node")
        links = links.union(in_block_pairs(small, "node", "size", "id", group_rows).mapInArrow(_leaf_links(least, whole_labels=False), "a long, b long"))
        planted = sizes.where(F.col("size") > group_rows)
        at = parts.join(planted, "node").withColumn("at", _projection(F.lit(0)))
        cuts = at.groupBy("node").agg(F.percentile_approx("at", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("quartiles"))
        near = OVERLAP * (F.col("quartiles")[2] - F.col("quartiles")[0]) / QUARTILES_APART
        cuts = cuts.select("node", F.col("quartiles")[1].alias("middle"), near.alias("near"))
        sides = F.array_compact(
            F.array(F.when(F.col("at") <= F.col("middle") + F.col("near"), F.lit(0)), F.when(F.col("at") >= F.col("middle") - F.col("near"), F.lit(1)))
        )
        halves = at.join(cuts, "node").select("id", "vector", "node", F.explode(sides).alias("side"))
        parts = stored(halves.select("id", "vector", F.xxhash64("node", "side").alias("node")), "parts")
    found = stored(connected_components(links), "similar")

    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    together = found.join(sizes, "component").join(nodes.select("id", "vector", "copies"), "id")
    counted = in_block_pairs(together, "component", "size", "id", 128).mapInArrow(_count_links(least), "id long, n_links long")
    links = counted.groupBy("id").agg(F.sum("n_links").alias("others"))
    known = nodes.join(links, "id", "left").join(found, "id", "left")
    known = known.select("label", "direction", "length", "copies", "others", F.coalesce("component", "id").alias("component"))
    own = usable.withColumn("length", F.size("vector")).join(known, ["label", "direction", "length"]).select("id", "copies", "others", "component")
    component = F.coalesce("component", "id")
    return (
        all_rows.select("id")
        .join(own, "id", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
    )


def _projection(number):
    """A vector's length along a random direction, the same for all rows of a part, if the vector had length 1."""
    scale = math.sqrt(3) / 2**63
    along = F.transform("vector", lambda x, place: x * F.xxhash64("node", number, place) * scale)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return F.aggregate(along, F.lit(0.0), lambda s, x: s + x) / length
