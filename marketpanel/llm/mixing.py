"""Mix documents so that the domains of the corpus get given shares of its words.

A document belongs to every domain to some degree. A classifier predicts these
degrees, and each document gets a rate at which to draw it, such that the
expected words of each domain match the targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.bags import BUCKETS, bag_reader, buckets, training_bags
from marketpanel.llm.stages import stored


STORED_STEPS = 8


def train_domains(labelled: DataFrame, domains: list[str], max_rows: int = 5_000) -> np.ndarray:
    """For each word bucket and domain, the log probability of the bucket, from at most ``max_rows`` labelled texts.

    ``labelled`` has ``id``, ``label`` (the domain) and ``text``; other labels are ignored.
    """
    labels, row, bucket = training_bags(labelled.where(F.col("label").isin(domains)), max_rows)
    domain = np.array([domains.index(x) for x in labels], np.int64)
    seen = np.stack([np.bincount(bucket[domain[row] == k], minlength=BUCKETS) for k in range(len(domains))], axis=1) + 0.5
    return np.log(seen / seen.sum(axis=0)).astype(np.float32)


def domain_posteriors(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``posterior`` (the degree of each domain, summing to 1) of each whole text.

    The evidence of a text counts as that of 20 average words at most, so long
    texts do not become certain of one domain. Texts without words belong to all
    domains alike.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = bag_reader()
        for batch in batches:
            done = 0
            for words in reader.chunks(batch.column(1)):
                n, bucket = len(words.counts), buckets(words)
                text = np.repeat(np.arange(n), words.counts)
                total = np.stack([np.bincount(text, column[bucket], n) for column in model.T], axis=1)
                total = total * (np.minimum(words.counts, 20) / np.maximum(words.counts, 1))[:, None]
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                posterior = pa.array(list(odds / odds.sum(axis=1, keepdims=True)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, n), pa.array(words.counts), posterior], names=["id", "n_words", "posterior"]
                )
                done += n

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(read, "id long, n_words long, posterior array<double>")


def document_rates(
    members: DataFrame, targets: list[float], least_rate: float = 0.0, tolerance: float = 1e-4, max_steps: int = 100
) -> DataFrame:
    """``members`` (from ``domain_posteriors``) with the ``rate`` at which to draw each document.

    ``targets`` are the domains' shares of the words. Projected gradient steps minimise the squared gaps between
    expected and wanted words of each domain, each relative to the domain's size, while no rate falls below
    ``least_rate``. With a least rate of 0 the wanted total is that of the corpus, and the rates start from 1. Otherwise
    the total follows from the rates, which start where they would reach the targets if each document had one domain only.

    Each step is one aggregation over the documents, and the rates are stored every few steps. Steps end
    when every domain is within ``tolerance`` of its target.
    """
    shares = np.array(targets, float) / sum(targets)
    columns = [F.col("posterior")[k] for k in range(len(shares))]

    def weighted(weights: np.ndarray):
        return sum((c * F.lit(float(w)) for c, w in zip(columns, weights, strict=True)), F.lit(0.0))

    def expected(rated: DataFrame) -> np.ndarray:
        sums = [F.coalesce(F.sum(F.col("rate") * F.col("n_words") * c), F.lit(0.0)) for c in columns]
        return np.array(rated.agg(*(s.alias(f"domain_{k}") for k, s in enumerate(sums))).first(), float)

    rated = members.withColumn("rate", F.lit(1.0))
    reached = expected(rated)
    sizes, total = np.maximum(reached, 1.0), reached.sum()
    if least_rate:
        start = shares / sizes
        start *= least_rate / start[start > 0].min()
        rated = rated.withColumn("rate", F.greatest(F.lit(float(least_rate)), weighted(start)))
        reached = expected(rated)
    for step in range(1, max_steps + 1):
        wanted = shares * (reached.sum() if least_rate else total)
        if np.all(np.abs(reached - wanted) <= tolerance * np.maximum(wanted, 1.0)):
            break
        rated = rated.withColumn("rate", F.greatest(F.lit(float(least_rate)), F.col("rate") - weighted((reached - wanted) / sizes)))
        if step % STORED_STEPS == 0:
            rated = stored(rated, "rates")
        reached = expected(rated)
    return rated


def mixture(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    least_rate: float = 0.0,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``posterior``, ``rate`` and ``copies``.

    ``targets`` gives each domain's share of the words, ``posterior`` the degrees in
    the same order. ``copies`` is how often to take the document: the rate, rounded
    up or down by the hash of the id so that the average is right. Texts that
    are null or without words get a rate but add no words to any domain.
    """
    domains = list(targets)
    members = stored(domain_posteriors(docs, train_domains(labelled, domains), id_col, text_col), "domains")
    rated = document_rates(members, list(targets.values()), least_rate)
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).withColumnRenamed("id", id_col)
