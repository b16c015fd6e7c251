"""The languages of texts, which may hold several.

Each text is a mixture of languages: every word comes from one of them, and
expectation-maximisation finds the share of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.words import WordReader, Words

BUCKETS = 1 << 16
BLOCK_WORDS = 1 << 16
ROUNDS = 10
LEAST_LIKELY = 0.01
LEAST_GAIN = 3.0


def letter_reader() -> WordReader:
    """Reads runs of ASCII letters and characters beyond ASCII."""
    return WordReader(bytes(b for b in range(128) if not chr(b).isalpha()))


def trigram_buckets(words: Words, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each byte of words ``lo`` to ``hi`` with the bytes beside it, and where each word's begin.

    Beside the first and last byte of a word is a space.
    """
    starts, lengths = words.starts[lo:hi], words.ends[lo:hi] - words.starts[lo:hi]
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
    middle = words.data[at].astype(np.uint32)
    left, right = np.roll(middle, 1), np.roll(middle, -1)
    left[first] = right[first + lengths - 1] = 32
    codes = (left << np.uint32(16) | middle << np.uint32(8) | right) * np.uint32(0x9E3779B1)
    return codes >> np.uint32(16), first


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    reader = letter_reader()
    for batch in batches:
        for label in batch.column(0).unique().to_pylist():
            total = counts.setdefault(label, np.zeros(BUCKETS, np.int64))
            for words in reader.chunks(batch.column(1).filter(pc.equal(batch.column(0), label))):
                for lo in range(0, len(words.starts), BLOCK_WORDS):
                    total += np.bincount(trigram_buckets(words, lo, lo + BLOCK_WORDS)[0], minlength=BUCKETS)
    for label, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(seen)), pa.array(seen), pa.array(total[seen])], names=["label", "bucket", "n"])


def train_languages(labelled: DataFrame, max_texts: int = 4_000) -> tuple[list[str], np.ndarray]:
    """Language names, and for each language the log probability of each trigram bucket.

    ``labelled`` has ``id``, ``label`` (the language) and ``text``. Of a language with more than ``max_texts``
    texts, about as many are taken, by the hashes of their ids. Rows without a label or text are ignored.
    """
    labelled = labelled.where("label is not null and text is not null")
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    taken = F.lit(0)
    for label, size in sizes.items():
        taken = F.when(F.col("label") == label, F.lit(int((1 << 40) * min(1, max_texts / size)))).otherwise(taken)
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < taken)
    texts = sample.select(F.col("label").cast("string"), F.lower("text"))
    counts = texts.mapInArrow(_count_trigrams, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["label"].to_pylist()))
    seen = np.full((BUCKETS, len(names)), 0.5)
    seen[counts["bucket"].to_numpy(), [names.index(x) for x in counts["label"].to_pylist()]] += counts["n"].to_numpy()
    return names, np.log(seen / seen.sum(axis=0)).astype(np.float32).T.copy()


def word_likelihoods(words: Words, model: np.ndarray) -> np.ndarray:
    """For each language, how likely each word is, against the language where it is likeliest.

    Never below ``LEAST_LIKELY``: a word may be a name or a code and belong to no language.
    """
    out = np.zeros((len(model), len(words.starts)), np.float32)
    for lo in range(0, len(words.starts), BLOCK_WORDS):
        bucket, first = trigram_buckets(words, lo, lo + BLOCK_WORDS)
        for language, logs in enumerate(model):
            out[language, lo : lo + BLOCK_WORDS] = np.add.reduceat(logs[bucket], first)
    return np.maximum(np.exp(out - out.max(axis=0)), np.float32(LEAST_LIKELY))


def mixture_shares(likely: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each allowed language's share in each text, and the log likelihood of the text's words under them.

    ``likely`` holds the words' likelihoods, text after text, and ``first`` where each text's begin. Every text has a word.
    """
    n_words = np.diff(np.append(first, likely.shape[1])).astype(np.float32)
    text = np.repeat(np.arange(len(first)), n_words.astype(int))
    shares = allowed / allowed.sum(axis=0)
    for _ in range(ROUNDS):
        each = likely * shares[:, text]
        each /= each.sum(axis=0)
        shares = np.stack([np.add.reduceat(one, first) for one in each]) / n_words
    total = (likely * shares[:, text]).sum(axis=0)
    return shares, np.add.reduceat(np.log(total), first)


def language_shares(likely: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each language's share in each text, given all languages, and given the set that explains the text best.

    Languages join the set in the order of their share, as long as each raises the log likelihood by more
    than half the log of the number of words, and by more than ``LEAST_GAIN``.
    """
    every = np.ones((len(likely), len(first)), np.float32)
    overall, _ = mixture_shares(likely, first, every)
    rank = np.argsort(np.argsort(-overall, axis=0, kind="stable"), axis=0)
    best = (rank < 1).astype(np.float32)
    n_words = np.diff(np.append(first, likely.shape[1]))
    score = np.add.reduceat(np.log((likely * np.repeat(best, n_words, axis=1)).sum(axis=0)), first)
    rest = np.arange(len(first))
    for size in range(2, len(likely) + 1):
        # Only texts that the last language made likelier are tried with one more.
        n_rest = n_words[rest]
        own = np.cumsum(n_rest) - n_rest
        rows = np.arange(n_rest.sum()) + np.repeat(first[rest] - own, n_rest)
        shares, now = mixture_shares(likely[:, rows], own, (rank[:, rest] < size).astype(np.float32))
        better = now - score[rest] > np.maximum(np.log(n_rest) / 2, LEAST_GAIN)
        rest = rest[better]
        if not len(rest):
            break
        best[:, rest], score[rest] = shares[:, better], now[better]
    return overall, best


def document_languages(docs: DataFrame, names: list[str], model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of each whole text, by a model from ``train_languages``.

    Returns for every row ``id_col``, ``lang_pred`` (the language with the largest share), ``score`` (its share when every
    language may take part, so short or doubtful texts score lower) and ``languages`` (the shares of the languages
    chosen for the text, as a map). A text that is null or has no letter is ``und``, with score 0 and an empty map. With a model of
    no languages, all are. Repeated rows are kept, other columns ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = letter_reader()
        for batch in batches:
            predicted, scores, sets = [], [], []
            lettered = batch.column(2).to_numpy(zero_copy_only=False) if names else np.zeros(len(batch), bool)
            for words in reader.chunks(batch.column(1)):
                known = lettered[len(scores) : len(scores) + len(words.counts)] & (words.counts > 0)
                at = np.cumsum(known) - 1
                if known.any():
                    used, n_words = np.repeat(known, words.counts), words.counts[known]
                    words = words._replace(starts=words.starts[used], ends=words.ends[used])
                    overall, best = language_shares(word_likelihoods(words, model), np.cumsum(n_words) - n_words)
                    top = best.argmax(axis=0)
                for k, is_known in enumerate(known.tolist()):
                    text = at[k]
                    predicted.append(names[top[text]] if is_known else "und")
                    scores.append(float(overall[top[text], text]) if is_known else 0.0)
                    sets.append([(names[j], float(best[j, text])) for j in np.flatnonzero(best[:, text])] if is_known else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(predicted, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.map_(pa.string(), pa.float64()))],
                names=[id_col, "lang_pred", "score", "languages"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, F.lower(F.col(text_col).cast("string")), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    return texts.mapInArrow(read, f"`{id_col}` {id_type}, lang_pred string, score double, languages map<string, double>")
