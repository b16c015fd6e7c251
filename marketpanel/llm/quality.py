"""Quality rules for documents, run as a cascade that stops at the first rejection."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.words import Words, WordReader, shingles

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


class Text(NamedTuple):
    """One text as the rules see it: its measures, its UTF-8 bytes and the hashes of its words."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    data: np.ndarray
    hashes: np.ndarray


def many_symbols(text: Text) -> bool:
    return text.n_symbols > 0.1 * text.n_words


def odd_word_length(text: Text) -> bool:
    return not 2 <= text.word_chars / text.n_words <= 30


def mostly_copied_lines(text: Text) -> bool:
    return 2 * text.n_dup_lines > 1 + np.count_nonzero(text.data == 10)


def stuttering(text: Text) -> bool:
    """More than three in ten words repeat the word before."""
    return np.count_nonzero(text.hashes[1:] == text.hashes[:-1]) > 0.3 * text.n_words


def mostly_one_word(text: Text) -> bool:
    return np.unique(text.hashes, return_counts=True)[1].max() > 0.4 * text.n_words


def few_letters(text: Text) -> bool:
    """Fewer than half of the word characters are letters; bytes beyond ASCII count as letters."""
    lower = text.data | 32
    letters = np.count_nonzero((lower >= ord("a")) & (lower <= ord("z")) | (text.data >= 0xC0))
    return 2 * letters < text.word_chars


RULES: dict[str, Callable[[Text], bool]] = {
    f.__name__: f for f in (many_symbols, odd_word_length, mostly_copied_lines, stuttering, mostly_one_word, few_letters)
}


def _distinct_in_text(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether it is its text's first of that hash, and how often the text has it."""
    own = hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first, place, uses = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(own), bool)
    is_first[first] = True
    return is_first, uses[place]


def measure(words: Words, lines: Words) -> np.ndarray:
    """The ``MEASURES`` of each text, one column each. ``lines`` are the same texts split at line ends."""
    n = len(words.counts)
    text = np.repeat(np.arange(n), words.counts)
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    symbols = np.concatenate([[0], np.cumsum(symbol[words.data])])
    line_text = np.repeat(np.arange(n), lines.counts)
    with_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    line_text, line_hashes = line_text[with_word], lines.hashes[with_word]
    again = ~_distinct_in_text(line_text, line_hashes)[0]
    hashes, begins = shingles(words, 5)
    at = np.flatnonzero(begins)
    at = at[_distinct_in_text(text[at], hashes[at])[1] > 1]
    edges = np.zeros(len(text) + 6, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + 5, -1)
    repeated = np.cumsum(edges)[: len(text)] > 0
    return np.stack(
        [
            words.counts,
            np.bincount(text, chars[words.ends] - chars[words.starts], n).astype(np.int64),
            np.diff(symbols[words.text_bounds]),
            np.bincount(line_text[again], minlength=n),
            np.bincount(text[repeated], minlength=n),
        ],
        axis=1,
    )


def _measured(column: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    for words, lines in zip(WordReader().chunks(column), WordReader(b"\n").chunks(column), strict=True):
        yield words, measure(words, lines)


def _failing(measures: np.ndarray) -> np.ndarray:
    return (measures[:, 0] < MIN_WORDS) | (100 * measures[:, 4] > MAX_REPEATED_PERCENT * measures[:, 0])


def _texts(words: Words, measures: np.ndarray) -> Iterator[tuple[int, Text]]:
    """The texts that pass the base rules, with their place."""
    for k in np.flatnonzero(~_failing(measures)).tolist():
        data = words.data[words.text_bounds[k] : words.text_bounds[k + 1]]
        yield k, Text(*measures[k, :4].tolist(), data, words.hashes[words.first[k] : words.first[k + 1]])


def order_rules(
    docs: DataFrame, rules: dict[str, Callable[[Text], bool]], id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 1_000
) -> list[str]:
    """Names of the rules, those that reject the most texts per second first.

    Each rule runs over the same ``sample_rows`` texts at most: an eighth of the rows, by the hash of their ids, of as
    many partitions as it takes. The order affects only how long the cascade takes, since a text is kept if no rule rejects it.
    """
    eighth = docs.where(F.pmod(F.xxhash64(id_col), F.lit(8)) == 0).select(F.col(text_col).cast("string"))
    sample = pa.array([row[0] for row in eighth.take(sample_rows)], pa.string())
    texts = [text for words, measures in _measured(sample) for _, text in _texts(words, measures)]
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sum(map(rule, texts))
        gain[name] = (rejected + 0.01) / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda name: -gain[name])


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Callable[[Text], bool]] = RULES
) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    The columns are ``id_col``; ``n_words`` (runs of characters other than ASCII
    white space); ``word_chars`` (their code points); ``n_symbols`` (characters
    of ``SYMBOLS``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words within five-word runs that the text has more than
    once); ``base_failed`` (fewer than ``MIN_WORDS`` words, or over
    ``MAX_REPEATED_PERCENT`` per cent repeated); ``kept``. A null text has no
    words, so it is not kept. Texts that pass the base rules go through ``rules``
    in the order that ``order_rules`` finds, until one rejects them.
    """
    cascade = [rules[name] for name in order_rules(docs, rules, id_col, text_col)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words, measures in _measured(batch.column(1)):
                kept = np.zeros(len(measures), bool)
                for k, text in _texts(words, measures):
                    kept[k] = not any(rule(text) for rule in cascade)
                ids = batch.column(0).slice(done, len(measures))
                done += len(measures)
                columns = [ids, *(pa.array(np.ascontiguousarray(c)) for c in measures.T), pa.array(_failing(measures)), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", *MEASURES, "base_failed", "kept"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, " + "".join(f"{c} long, " for c in MEASURES) + "base_failed boolean, kept boolean"
    return texts.mapInArrow(read, schema).withColumnRenamed("id", id_col)
