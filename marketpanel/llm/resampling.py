"""Draw documents so that their word runs resemble those of a target text collection.

Importance resampling after hashed n-gram features: a run of words weighs more
the more frequent it is in the target than in the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.stages import stored

# Words consist of ASCII letters and digits and of all other characters beyond ASCII.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
CHUNK_WORDS = 1 << 17


def _zero_byte_tables() -> list[np.ndarray]:
    """For each k, what appending 2^k zero bytes makes of a CRC-32, byte by byte of the CRC."""
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ np.uint32(0xEDB88320), state >> 1)
    values = np.arange(256, dtype=np.uint32)
    tables = [np.stack([state, *(values << np.uint32(8 * k) for k in range(3))])]
    for _ in range(40):
        tables.append(_appended(tables[-1], tables[-1]))
    return tables


def _appended(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = table[0][crc & 255]
    for k in range(1, 4):
        out = out ^ table[k][(crc >> np.uint32(8 * k)) & 255]
    return out


ZERO_BYTES = _zero_byte_tables()


def crc_between(before: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of the last ``length`` bytes of a string, from those of the whole and of what comes before.

    A CRC is linear over GF(2): the part before, shifted by ``length`` zero
    bytes, cancels out of the whole.
    """
    shifted = before.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        long = (length >> k) & 1 == 1
        shifted[long] = _appended(ZERO_BYTES[k], shifted[long])
    return after ^ shifted


def run_buckets(column: pa.Array, run_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some whole texts at a time: their word counts, and text and bucket of each run of words.

    The texts are read once, and the CRC of all that was read so far is noted
    before and after each word. Memory follows the longest text.
    """
    counts, lengths, before, after, crc = [], [], [], [], 0
    for k, text in enumerate(column):
        text = text.as_py()
        words = text.encode().translate(_NORMAL).split() if text else []
        counts.append(len(words))
        lengths += map(len, words)
        for word in words:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
        if len(before) < CHUNK_WORDS and k < len(column) - 1:
            continue
        text_of = np.repeat(np.arange(len(counts)), counts)
        ends = np.cumsum(np.array(lengths, np.int64) + 1) - 1
        starts = ends - np.array(lengths, np.int64)
        first, last = np.array(before, np.uint32), np.array(after, np.uint32)
        texts, found = [], []
        for n in range(min(run_words, len(text_of))):
            upto = len(text_of) - n
            whole = text_of[:upto] == text_of[n:]
            crcs = crc_between(first[:upto][whole], last[n:][whole], (ends[n:] - starts[:upto])[whole])
            texts.append(text_of[:upto][whole])
            found.append(crcs.astype(np.int64) % buckets)
        none = np.zeros(0, np.int64)
        yield np.array(counts, np.int64), np.concatenate([none, *texts]), np.concatenate([none, *found])
        counts, lengths, before, after, crc = [], [], [], [], 0


def bucket_counts(texts: DataFrame, run_words: int, buckets: int) -> np.ndarray:
    """How many runs of 1 to ``run_words`` words fall into each bucket, over all texts of the only column."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in run_buckets(batch.column(0), run_words, buckets):
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "runs"])

    table = texts.mapInArrow(read, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[table["bucket"].to_numpy()] = table["runs"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    every, wanted, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (every + buckets) / ((s + 1) * (wanted + buckets))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def target_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    run_words: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` per cent of the documents, those like the target being likelier.

    Words are runs of ASCII letters and digits (A to Z in lower case) and of all characters beyond ASCII.
    The features of a text are its runs of 1 to ``run_words`` words, hashed into ``buckets``. Its weight is
    their mean gain (see ``bucket_gains``), its score the weight plus Gumbel noise drawn from
    ``seed`` and the id, so taking the highest scores samples without replacement.

    Returns for every row ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, ... by
    falling score (then rising id) of the rows drawn, null of others. Rows with fewer than ``least_words`` words
    or a null id are never drawn and don't count towards the percentage. Null texts have no words; texts
    without words weigh 0. Repeated rows count each time. Other columns are ignored.

    Counts cover all texts. Only the bucket counts come to the driver. Ranks need no global
    sort: rows are numbered among those of equal score, after a running total over the distinct
    scores, of which there are at most some ten thousand.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = target.select(F.col(target_text_col).cast("string"))
    gains = bucket_gains(bucket_counts(texts.select("text"), run_words, buckets), bucket_counts(wanted, run_words, buckets))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for n_words, text, found in run_buckets(batch.column(1), run_words, buckets):
                n = np.bincount(text, minlength=len(n_words))
                total = np.zeros(len(n_words), np.int64)
                np.add.at(total, text, gains[found])
                columns = [batch.column(0).slice(done, len(n_words)), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])
                done += len(n_words)

    id_type = texts.schema["id"].dataType.simpleString()
    weighed = texts.mapInArrow(read, f"id {id_type}, n_words long, n_features long, weight long")
    drawn_from = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_from + 0.5) / float(1 << 32))))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")

    eligible = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    sizes = scored.where(eligible).groupBy("score").agg(F.count("*").alias("size"))
    above = F.sum("size").over(Window.orderBy(F.desc("score"))) - F.col("size")
    quota = F.floor(F.sum("size").over(Window.partitionBy()) * percent / 100)
    drawn = sizes.select("score", above.alias("above"), quota.alias("quota")).where("above < quota")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = scored.where(eligible).join(drawn, "score", "left").withColumn("place", place)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("place") <= F.col("quota"), F.col("place")).cast("long").alias("rank")).union(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
