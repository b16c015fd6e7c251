"""Words of texts as numbered buckets, the input of the text classifiers.

Words are lower-case runs between white space and ASCII punctuation, hashed into
``BUCKETS`` buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.words import PUNCTUATION, WHITE_SPACE, WordReader, Words

BUCKETS = 1 << 18


def bag_reader() -> WordReader:
    return WordReader(WHITE_SPACE + PUNCTUATION, lower=True)


def buckets(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64)


def buckets_of(terms: list[str]) -> np.ndarray:
    """The buckets of single words."""
    return np.concatenate([buckets(words) for words in bag_reader().chunks(pa.array(terms, pa.string()))])


def distinct_pairs(text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets, given one (text, bucket) per word."""
    both = np.unique(text * BUCKETS + bucket)
    return both // BUCKETS, both % BUCKETS


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = bag_reader()
    for batch in batches:
        bags = []
        for words in reader.chunks(batch.column(1)):
            own = buckets(words)
            bags += [np.unique(own[lo:hi]).astype(np.int32) for lo, hi in zip(words.first[:-1], words.first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.list_(pa.int32()))], names=["label", "bag"])


def training_bags(labelled: DataFrame, max_rows: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Labels, and the distinct (row, bucket) pairs, of a bounded sample of labelled texts.

    ``labelled`` has the columns ``id``, ``label`` and ``text``. Of more than ``max_rows`` rows, about as
    many are taken, by the hashes of their ids and so whatever the order of the table.
    """
    sample = labelled.where("label is not null")
    n_rows = sample.count()
    if n_rows > max_rows:
        sample = sample.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int((1 << 40) * max_rows / n_rows))
    table = sample.select(F.col("label").cast("string"), F.col("text").cast("string")).mapInArrow(_bags, "label string, bag array<int>").toArrow()
    bags = table["bag"].combine_chunks()
    rows = np.repeat(np.arange(len(table)), np.diff(bags.offsets.to_numpy()))
    return table["label"].to_pylist(), rows, bags.flatten().to_numpy().astype(np.int64)
