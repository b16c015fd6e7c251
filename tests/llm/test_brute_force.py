"""The operators against plain versions that follow the definitions word by word, on random rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from marketpanel.llm import chat, licenses, lines, quality, queries, warc


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_measures(text):
    text = text or ""
    words = words_of(text)
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    uses = Counter(runs)
    repeated = {j for k, run in enumerate(runs) if uses[run] > 1 for j in range(k, k + 5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if words_of(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated)


def plain_kept(text, n_words, word_chars, n_symbols, n_dup_lines):
    words = words_of(text)
    return not (
        n_symbols > 0.1 * n_words
        or not 2 <= word_chars / n_words <= 30
        or 2 * n_dup_lines > len(text.split("\n"))
        or sum(a == b for a, b in zip(words, words[1:])) > 0.3 * n_words
        or max(Counter(words).values()) > 0.4 * n_words
        or 2 * sum(c.isalpha() or c > "\x7f" for w in words for c in w) < word_chars
    )


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(11)
    texts = [None, ""]
    for _ in range(400):
        # Few different words repeat a lot, many hardly ever; both kinds of text are wanted, and texts with odd words or none.
        stems = rng.choice([["wort", "état", "日本"], ["wort", "é", "x", "#", "<b>", "12345"]])
        pool = [f"{rng.choice(stems)}{k}" for k in range(rng.choice([4, 30, 400]))]
        texts.append("".join(rng.choice(pool) + rng.choice([" ", " ", " ", "\n", "\t", "  ", "\r\n", " "]) for _ in range(rng.randrange(90))))
    found = {r.doc_id: r for r in quality.quality_verdicts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    kept = 0
    for k, text in enumerate(texts):
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = plain = plain_measures(text)
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain
        assert r.base_failed == (n_words < 10 or 100 * n_repeat_words > 20 * n_words)
        assert r.kept == (not r.base_failed and plain_kept(text, *plain[:4]))
        kept += r.kept
    assert 20 < kept < 380


def without_repeats(texts, min_words):
    """Each text without the lines of any stretch of enough words that begins at an earlier place too."""
    worded = {k: [(n, line) for n, line in enumerate(text.split("\n")) if words_of(line)] for k, text in enumerate(texts)}
    first, stretches = {}, []
    for k, own in worded.items():
        for a in range(len(own)):
            for b in range(a, len(own)):
                content = tuple(line for _, line in own[a : b + 1])
                if sum(len(words_of(line)) for line in content) >= min_words:
                    stretches.append((k, own[a][0], own[b][0], content))
                    first.setdefault(content, (k, own[a][0]))
    gone = {(k, n) for k, a, b, content in stretches if (k, a) > first[content] for n in range(a, b + 1)}
    return {k: "\n".join(line for n, line in enumerate(text.split("\n")) if (k, n) not in gone) for k, text in enumerate(texts)}


def test_line_dedup(spark):
    rng = random.Random(12)
    pool = [" ".join(f"l{k}w{j}" for j in range(rng.randrange(1, 7))) for k in range(25)] + ["", "  "]
    passages = [[rng.choice(pool) for _ in range(rng.randrange(2, 9))] for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [rng.choice(pool)] for _ in range(rng.randrange(1, 6))]
        texts.append("\n".join(line for part in parts for line in part))
    expected = without_repeats(texts, 12)
    assert 20 < sum(expected[k] != t for k, t in enumerate(texts)) < 120
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.text for r in lines.without_repeated_runs(docs, min_words=12).collect()} == expected


def test_alignment_of_different_words_is_the_longest():
    rng = random.Random(13)
    for _ in range(200):
        text, template = (rng.sample(range(9), rng.randrange(8)) for _ in range(2))
        longest = max(size for size in range(len(template) + 1) for part in combinations(template, size) if [w for w in text if w in part] == list(part))
        pairs = licenses.patience_alignment(text, template)
        assert len(pairs) == longest
        assert all(text[a] == template[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_planted_notices(spark):
    rng = random.Random(14)
    notices = {"MIT": "Released under the MIT License", "Apache-2.0": "Licensed under the Apache License, Version 2.0", "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0"}
    texts, planted = [], []
    for _ in range(60):
        text, own = "", []
        for name in rng.choices(list(notices), k=rng.randrange(5)):
            text += " ".join(f"w{rng.randrange(99)}é" for _ in range(rng.randrange(5, 200))) + ". "
            own.append((name, len(text), len(text) + len(notices[name])))
            text += notices[name] + ". "
        texts.append(text)
        planted.append(own)
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[(n.license, n.begin, n.end) for n in r.notices] for r in sorted(found, key=lambda r: r.doc_id)] == planted


def test_archived_pages(spark, scratch):
    rng = random.Random(15)
    payloads = [None, "", "é" * 499, "é" * 500, "x" * 999, "x" * 1000, *(f"page {k} \r\n\r\n WARC/1.1 " * 60 for k in range(8))]
    pages = {k: rng.choice(payloads) for k in rng.sample(range(10**6), 300)}
    folder = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(list(pages.items()), "page_id long, html string").selectExpr("*", "'http://x' as url"), folder, shard_bytes=50_000)
    newest = {}
    for k, html in pages.items():
        newest[html] = max(k, newest.get(html, k))
    expected = {}
    for k, html in pages.items():
        payload = (html or "").encode()
        again = len(payload) >= 1000 and newest[html] != k
        expected[k] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", newest[html] if again else None)
    found = {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect()}
    assert found == expected


def test_conversations_read_back(spark):
    rng = random.Random(16)
    # Made-up turns: whole and broken control strings, backslashes and line ends in any order.
    parts = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_", "end|>", "<", "|>", "\\", "\\\\", "<s>", "</s>", "[INST]", "[/INST]", "\n", "", "é日", "ok "]
    rows, conversations = [], {}
    for k in range(200):
        turns = [(rng.choice(["user", "assistant", "system"]), "".join(rng.choices(parts, k=rng.randrange(7)))) for _ in range(rng.randrange(1, 7))]
        conversations[k] = turns
        rows += [(k, n, role, text or None) for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    order = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    for k, turns in conversations.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        wrong = [n for n, (role, _) in enumerate(turns) if role not in order[turns[n - 1][0] if n else ""]]
        r = found[k]
        assert (r.n_turns, r.loss_chars, r.wrong_turn) == (len(turns), len(trained), wrong[0] if wrong else None)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in formatted.select("conv_id", chat.whole_text(F.col("segments")).alias("text")).collect():
        assert r.text.count("<|im_start|>") == r.text.count("<|im_end|>") == len(conversations[r.conv_id])
        assert not re.search(r"<s>|</s>|\[/?INST\]", r.text)
        assert len(r.text) == found[r.conv_id].formatted_chars


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = queries.toxicity_of_documents(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    flagged = Counter((int(r.toxic), r.predicted) for r in rows)
    assert flagged[1, 1] >= 0.8 * (flagged[1, 0] + flagged[1, 1])
    assert flagged[0, 1] <= 0.01 * (flagged[0, 0] + flagged[0, 1])


def test_held_out_labels_do_not_matter(spark, sf001, scratch):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = {r.doc_id: r for r in queries.toxicity_of_documents(spark, sf001).collect()}
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 4 == 2) for k, r in found.items())
    # The same tables, but with every held-out label turned round.
    kind = labels.schema["toxic"].dataType
    turned = labels.withColumn("toxic", F.when(held_out, (1 - F.col("toxic").cast("int")).cast(kind)).otherwise(F.col("toxic")))
    turned.write.parquet(f"{scratch}/labels.parquet")
    spark.read.parquet(f"{sf001}/documents.parquet").write.parquet(f"{scratch}/documents.parquet")
    again = {r.doc_id: r.score for r in queries.toxicity_of_documents(spark, scratch).collect()}
    assert all(abs(again[k] - r.score) < 1e-6 for k, r in found.items())


def test_mixture_brings_languages_to_their_targets(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    words = queries.language_mixture(spark, sf001).join(documents, "doc_id").groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_words")).alias("n")).collect()
    total = sum(r.n for r in words)
    shares = {r.lang: r.n / total for r in words}
    assert all(abs(shares[lang] - share) < 0.03 for lang, share in queries.LANGUAGE_TARGETS.items())
