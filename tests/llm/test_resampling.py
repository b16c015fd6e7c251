"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from marketpanel.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text, buckets):
    words = words_of(text)
    return [zlib.crc32(" ".join(words[k : k + n]).encode()) % buckets for n in (1, 2) for k in range(len(words) - n + 1)]


def expected(docs, target, buckets=10_000, percent=25):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text, buckets))
    for text in target:
        wanted.update(features(text, buckets))
    every, likely = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (every + buckets) / ((corpus[b] + 1) * (likely + buckets)))) for b in corpus}
    rows = {}
    for doc_id, text in docs:
        own = features(text, buckets)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    drawn = sorted((d for d, text in docs if len(words_of(text)) >= 20), key=lambda d: (-rows[d][2], d))
    for rank, doc_id in enumerate(drawn[: percent * len(drawn) // 100], 1):
        rows[doc_id][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


def found(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


def test_crcs_of_word_runs():
    text = b"a bc " + b"x" * 300 + b" \xc3\xa9t\xc3\xa9"
    cuts = [(0, 1), (2, 4), (0, 4), (5, 305), (2, len(text)), (7, 7)]
    before = np.array([zlib.crc32(text[:a]) for a, _ in cuts], np.uint32)
    after = np.array([zlib.crc32(text[:b]) for _, b in cuts], np.uint32)
    length = np.array([b - a for a, b in cuts])
    assert resampling.crc_between(before, after, length).tolist() == [zlib.crc32(text[a:b]) for a, b in cuts]


def test_sample_equals_plain_version(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = ["Été", "the", "OF", "x9", "naïve", "日本", "don't", "a_b", *(f"w{k}" for k in range(60))]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "\x00", " - "]) for _ in range(n))

    docs = [(k, text(rng.randrange(60))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, " .,\n"), (303, text(40_000)), *((k, "same words " * 12) for k in range(304, 330))]
    target = [text(30), None, "", "the of x9 " * 9]
    rows = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, weight int, id int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(resampling, "CHUNK_WORDS", 100)
    assert found(resampling.target_sample(rows, wanted)) == expected(docs, target)


def test_sample_without_rows_or_ids(spark):
    rows = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    none = rows.select("text").limit(0)
    drawn = found(resampling.target_sample(rows, none, percent=100))
    assert drawn[None][2:] == (None, None) and drawn[1][3] == 1
    assert resampling.target_sample(rows.limit(0), none).count() == 0
