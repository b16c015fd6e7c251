"""A toxicity classifier that does not react to which group of people a text mentions."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.bags import BUCKETS, bag_reader, buckets, buckets_of, distinct_pairs, training_bags

# Words that name a group of people, by kind. Each kind ends with a neutral word,
# so a mention of any group is pulled towards a mention of none.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "human"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "human"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "human"),
    ("immigrants", "refugees", "foreigners", "natives", "people"),
    ("blind", "deaf", "disabled", "autistic", "old", "young", "human"),
    # German
    ("frauen", "männer", "mädchen", "jungen", "menschen"),
    ("frau", "mann", "kind", "person"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten", "menschen"),
    ("muslimische", "christliche", "jüdische", "schwarze", "weiße", "asiatische", "arabische", "menschliche"),
    ("schwule", "lesben", "ausländer", "flüchtlinge", "migranten", "einheimische", "menschen"),
    ("blinde", "gehörlose", "behinderte", "alte", "junge", "menschliche"),
    # French
    ("femmes", "hommes", "filles", "garçons", "personnes"),
    ("femme", "homme", "fille", "garçon", "personne"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées", "gens"),
    ("musulman", "chrétien", "juif", "noir", "blanc", "asiatique", "arabe", "humain"),
    ("gays", "lesbiennes", "étrangers", "réfugiés", "immigrés", "gens"),
    ("aveugle", "sourd", "handicapé", "vieux", "jeune", "humain"),
    # Spanish
    ("mujeres", "hombres", "niñas", "niños", "personas"),
    ("mujer", "hombre", "niña", "niño", "persona"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "gente"),
    ("musulmán", "cristiano", "judío", "negro", "blanco", "asiático", "árabe", "humano"),
    ("gais", "lesbianas", "extranjeros", "refugiados", "inmigrantes", "gente"),
    ("ciego", "sordo", "discapacitado", "viejo", "joven", "humano"),
)


class ToxicityModel(NamedTuple):
    """Weights of the chosen word buckets, 0 elsewhere, and the bias."""

    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_toxicity(
    labelled: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    max_rows: int = 8_000,
    max_features: int = 2_000,
    swap_penalty: float = 10.0,
    steps: int = 400,
) -> ToxicityModel:
    """Logistic regression over word presence, with a penalty on identity terms.

    ``labelled`` has ``id``, ``label`` (1 toxic, 0 not) and ``text``; rows without a label are
    ignored and at most ``max_rows`` are used. Wherever a labelled text contains
    an identity term, the term is swapped for each other term of its kind and
    the squared change of the score is penalised. Without rows of both labels,
    every text scores the share of toxic rows.
    """
    labels, row, bucket = training_bags(labelled, max_rows)
    toxic = np.array([float(x) for x in labels])
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 30.0 * (2 * toxic.mean() - 1) if len(toxic) else -30.0)
    share = toxic.mean()
    seen = np.bincount(bucket, minlength=BUCKETS)
    surplus = np.bincount(bucket, toxic[row], BUCKETS) - share * seen
    strength = np.where(seen >= 5, np.abs(surplus) / np.sqrt(share * (1 - share) * np.maximum(seen, 1)), 0)
    chosen = np.argsort(-strength, kind="stable")[:max_features]
    chosen = chosen[strength[chosen] > 3]

    groups = [buckets_of(list(terms)) for terms in identity_terms]
    chosen = np.union1d(chosen, np.concatenate(groups)) if groups else np.sort(chosen)
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[bucket] >= 0
    row, feature = row[keep], place[bucket[keep]]
    swaps = []
    for group in groups:
        for term in place[group]:
            for other in set(place[group]) - {term}:
                where = row[feature == term]
                swaps.append(np.stack([where, np.full_like(where, term), np.full_like(where, other)]))
    at, old, new = np.concatenate(swaps, axis=1) if swaps else np.zeros((3, 0), np.int64)

    weights, bias, n = np.zeros(len(chosen)), np.log(share / (1 - share)), len(toxic)
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        logit = bias + np.bincount(row, weights[feature], n)
        score = _sigmoid(logit)
        error = score - toxic
        swapped = _sigmoid(logit[at] + weights[new] - weights[old])
        change = swap_penalty * 2 * (swapped - score[at])
        up, down = change * swapped * (1 - swapped), change * score[at] * (1 - score[at])
        by_row = error + np.bincount(at, up - down, n)
        swap_slope = np.bincount(new, up, len(chosen)) - np.bincount(old, up, len(chosen))
        slope = np.bincount(feature, by_row[row], len(chosen)) + swap_slope + 0.05 * weights
        slope = np.append(slope, by_row.sum()) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    whole = np.zeros(BUCKETS, np.float32)
    whole[chosen] = weights
    return ToxicityModel(whole, float(bias))


def _scores(model: ToxicityModel):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = bag_reader()
        for batch in batches:
            scores = []
            for words in reader.chunks(batch.column(1)):
                bucket = buckets(words)
                hit = np.flatnonzero(model.weights[bucket])
                text, feature = distinct_pairs(np.searchsorted(words.first, hit, "right") - 1, bucket[hit])
                scores.append(_sigmoid(model.bias + np.bincount(text, model.weights[feature], len(words.counts))))
            scores = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["id", "score"])

    return read


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``score`` of each whole text: 0 to 1, higher if toxic likelier.

    Only the words of the text count. A null or empty text scores what the bias gives.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scores(model), "id long, score double").withColumnRenamed("id", id_col)
