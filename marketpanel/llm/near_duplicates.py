"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Bands of MinHash samples propose pairs, odd sketches of many more samples discard
the pairs that are too different, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.blocks import across, in_block_pairs, spanning_pairs, whole_groups
from marketpanel.llm.components import connected_components
from marketpanel.llm.stages import stored
from marketpanel.llm.words import WordReader, mix, shingle_sets

BANDS = 20
BAND_ROWS = 4
SKETCH_SAMPLES = 1024
SKETCH_BITS = 1024
LARGEST_UNION = 8 * SKETCH_SAMPLES
PROFILE = "id long, n_shingles long, set_1 long, set_2 long, sketch array<long>, bands array<long>"


def min_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, some thousand members at a time."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[k : k + 4096, None] * factors).min(axis=0), out=low)
    return low


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which each sample flips one bit, so equal samples cancel out in the XOR of two sketches.

    The samples come from one permutation: hashes are dealt into bins, and each bin that
    has any gives its smallest one.
    """
    hashes = np.sort(mix(shingles ^ np.uint64(0x5DEECE66D)))
    bins = hashes >> np.uint64(65 - SKETCH_SAMPLES.bit_length())
    samples = hashes[np.append(True, bins[1:] != bins[:-1])]
    bits = mix(samples) % np.uint64(SKETCH_BITS)
    odd = (np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) % 2).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


def sketch_limits(similarity: float) -> np.ndarray:
    """For each size of a union, the most differing bits of the sketches of two sets that are at least this similar.

    Each set flips a bit for each bin where it has a member, unless the smallest member of both sets together, which is
    common to them with the probability ``similarity``, cancels both flips. Flips of one bit cancel out too.
    Six standard deviations above the mean leave out fewer than one true pair in a hundred million.
    """
    per_bin = np.arange(LARGEST_UNION + 1) / SKETCH_SAMPLES
    own, either = (-np.expm1(-per_bin * share) for share in ((1 + similarity) / 2, 1))
    flips = 2 * SKETCH_SAMPLES * (own - similarity * either)
    even, pair = (1 - 2 / SKETCH_BITS) ** flips, (1 - 4 / SKETCH_BITS) ** flips
    spread = SKETCH_BITS / 4 * (1 - even**2 + (SKETCH_BITS - 1) * (pair - even**2)) + 2 * even**2 * flips * similarity
    return np.ceil(SKETCH_BITS / 2 * (1 - even) + 6 * np.sqrt(np.maximum(spread, 0)) + 2).astype(np.int32)


def _profiles(shingle_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=True)
        factors = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        places = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            rows, sketches, bands = [], [], []
            for words in reader.chunks(batch.column(1)):
                for own in shingle_sets(words, shingle_words):
                    rows.append([len(own), own.sum(), mix(own ^ np.uint64(0xA5A5A5A5)).sum()])
                    if not len(own):
                        sketches.append(None)
                        bands.append(None)
                        continue
                    key = places
                    for part in min_hashes(own, factors).reshape(BANDS, BAND_ROWS).T:
                        key = mix(key + part)
                    sketches.append(odd_sketch(own).view(np.int64))
                    bands.append(key.view(np.int64))
            values = np.array(rows, np.uint64).reshape(len(rows), 3).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in values.T), *(pa.array(x, pa.list_(pa.int64())) for x in (sketches, bands))],
                names=["id", "n_shingles", "set_1", "set_2", "sketch", "bands"],
            )

    return read


def _alike_sketches(percent: int):
    limits = sketch_limits(percent / 100)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["band", "low", "high"]):
            ids, sizes, block = (table[c].to_numpy() for c in ("id", "n_shingles", "block"))
            sketches = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
            a, b = [], []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if hi - lo < 2:
                    continue
                bits = sum(np.bitwise_count(s[:, None] ^ s).astype(np.int32) for s in sketches[lo:hi].T)
                size = sizes[lo:hi]
                union = np.minimum((size[:, None] + size) * 100 // (100 + percent) + 1, LARGEST_UNION)
                alike = (bits <= limits[union]) & (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size))
                members, roots = spanning_pairs(alike & across(block[lo:hi]))
                a += [lo + x for x in members]
                b += [lo + x for x in roots]
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return read


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common members for each two of the sets."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    repeated = uses[column] > 1
    column, row = (np.cumsum(uses > 1) - 1)[column[repeated]], row[repeated]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((len(sets), len(sets)))
    width = 8192
    for k in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [k, k + width])
        present = np.zeros((len(sets), width), np.float32)
        present[row[lo:hi], column[lo:hi] - k] = 1
        total += present @ present.T
    return total


def _linked_sets(shingle_words: int, percent: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=True)
        for table, bounds in whole_groups(batches, ["component", "low", "high"]):
            ids, block = table["id"].to_numpy(), table["block"].to_numpy()
            a, b = [], []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if hi - lo < 2:
                    continue
                texts = table["text"].slice(lo, hi - lo)
                sets = [s for words in reader.chunks(texts) for s in shingle_sets(words, shingle_words)]
                sizes, both = np.array([len(s) for s in sets]), shared_counts(sets)
                linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
                members, roots = spanning_pairs(linked & across(block[lo:hi]))
                a += [lo + x for x in members]
                b += [lo + x for x in roots]
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return read


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document with the group of near duplicates that it belongs to.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case. A document's set holds its distinct runs of ``shingle_words``
    words; a shorter text is one run as a whole. Two documents are linked when
    their sets share at least ``percent`` per cent of their union.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, itself included) and ``kept`` (whether the row is that one).
    Texts that are null or without words have no shingles and link with nothing.
    Ids must be unique integers and not null. Other columns are ignored.

    Documents with equal sets count as one node. Nodes that share a band and
    whose sketches are close enough form loose groups; within these, the full
    sets are compared, block by block, so a group of any size is compared whole
    and only a spanning tree of its links is written.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profile = stored(texts.mapInArrow(_profiles(shingle_words), PROFILE), "profiles")
    same = ["n_shingles", "set_1", "set_2"]
    nodes = profile.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node"))
    members = stored(
        profile.select("id", *same).join(nodes, same, "left").select("id", "n_shingles", F.coalesce("node", "id").alias("node")), "members"
    )
    heads = profile.join(members.where("id = node and n_shingles > 0").select("id"), "id", "left_semi")
    buckets = heads.select(F.explode("bands").alias("band"), "id")
    sizes = stored(buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band_sizes")
    # Only documents that share a band with others need their sketches there.
    shared = buckets.join(sizes, "band").join(heads.select("id", "n_shingles", "sketch"), "id")
    alike = in_block_pairs(shared, "band", "size", "id", 512).mapInArrow(_alike_sketches(percent), "a long, b long")
    loose = stored(connected_components(alike), "loose")
    sizes = loose.groupBy("component").agg(F.count("*").alias("size"))
    # Texts go to their groups by a shuffle at any size, never by a broadcast of the groups.
    compared = loose.join(sizes, "component").hint("merge").join(texts, "id")
    links = in_block_pairs(compared, "component", "size", "id", 128).mapInArrow(_linked_sets(shingle_words, percent), "a long, b long")
    found = connected_components(links).withColumnRenamed("id", "node")
    return members.join(found, "node", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
        (F.col("id") == F.coalesce("component", "node")).alias("kept"),
    )
