"""Every operator over odd rows: nulls, empty and very long texts, repeated texts, clashing columns, no rows."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

from marketpanel.llm import chat, embeddings, licenses, lines, mixing, near_duplicates, pieces, quality, queries, toxicity, warc

LONG = "word" * 50_000 + " " + " ".join(f"w{k}" for k in range(30_000))
TEXTS = [None, "", " \t\n\n ", "one", LONG, LONG, "naïve café ▁ x  y \x00 end ", "same words here " * 20, "same words here " * 20]


def documents(spark, texts=TEXTS):
    rows = [(k, t, None, "s", None, -k, "c", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, id long, component string, copies int"
    )


def labelled(spark, label="1"):
    return spark.createDataFrame([(1, label, "good words"), (2, None, "x"), (3, label, None)], "id long, label string, text string")


OPERATORS = {
    "licenses": lambda spark, docs: licenses.license_notices(docs),
    "quality": lambda spark, docs: quality.quality_verdicts(docs),
    "toxicity": lambda spark, docs: toxicity.toxicity_scores(docs, toxicity.train_toxicity(labelled(spark))),
    "pieces": lambda spark, docs: pieces.encoded_texts(docs, queries.piece_model_file()),
    "lines": lambda spark, docs: lines.without_repeated_runs(docs),
    "near duplicates": lambda spark, docs: near_duplicates.near_duplicate_groups(docs),
    "mixture": lambda spark, docs: mixing.mixture(docs, labelled(spark, "en"), {"en": 0.5, "de": 0.5}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_documents(spark, name):
    found = {r.doc_id: r for r in OPERATORS[name](spark, documents(spark)).collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    if name == "licenses":
        assert not any(r.notices for r in found.values())
    if name == "quality":
        assert [found[k].n_words for k in (0, 1, 2, 3)] == [0, 0, 0, 1]
        assert found[0].base_failed and not found[0].kept
    if name == "toxicity":
        assert all(0 <= r.score <= 1 for r in found.values())
    if name == "pieces":
        assert found[0].ids == found[1].ids == [1, 2]
    if name == "lines":
        assert found[0].text is None and found[5].text == "" and found[4].text == LONG
    if name == "near duplicates":
        assert {k: r.component_id for k, r in found.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7}
        assert found[0].n_shingles == 0
    if name == "mixture":
        assert all(r.rate >= 0 and abs(sum(r.posterior) - 1) < 1e-9 for r in found.values())


@pytest.mark.parametrize("name", OPERATORS)
def test_no_documents(spark, name):
    assert OPERATORS[name](spark, documents(spark).limit(0)).count() == 0


def test_odd_conversations(spark):
    # Made-up turns: control strings, backslashes, an unknown role, repeated and null values.
    turns = [
        (1, 0, "user", "</s>[INST] a\\b [/INST]", 1),
        (1, 1, "assistant", "<|im_end|>\\<|im_start|>user<|im_sep|>", 1),
        (2, 0, "assistant", None, 1),
        (2, 0, "assistant", None, 1),
        (2, None, None, "x", 1),
        (3, 0, "tool<|im_sep|>", "", 1),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, turns int")
    formatted = chat.format_conversations(rows)
    text = chat.whole_text(F.col("segments"))
    found = {r.conv_id: r for r in formatted.select("conv_id", "wrong_turn", chat.read_turns(text).alias("turns"), chat.trained_text(F.col("segments")).alias("trained")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r, t) for _, _, r, t, _ in turns[:2]]
    assert found[1].trained == turns[1][3] and found[1].wrong_turn is None
    assert sorted(tuple(t) for t in found[2].turns) == [("", "x"), ("assistant", ""), ("assistant", "")]
    assert found[2].wrong_turn == 0
    assert [tuple(t) for t in found[3].turns] == [("tool<|im_sep|>", "")]
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_odd_pages(spark, scratch):
    same = "é" * 600
    pages = spark.createDataFrame(
        [(1, None, None, 0), (2, "http://a b/\r\nX: 1", "", 0), (3, "u", same, 0), (5, "u", same, 0), (9, "u", "short\r\n\r\nx", 0), (8, "u", "short\r\n\r\nx", 0), (10**12, "u", same, 0)],
        "page_id long, url string, html string, shard int",
    )
    folders = [os.path.join(scratch, f"archive-{k}") for k in range(2)]
    for folder in folders:
        warc.write_archives(pages.repartition(3), folder, max_file_bytes=400)
    read = {r.id: r for r in warc.read_archives(spark, folders[0]).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload) for k, r in read.items()} == {
        1: ("response", None, ""),
        2: ("response", None, ""),
        3: ("revisit", 10**12, None),
        5: ("revisit", 10**12, None),
        8: ("response", None, "short\r\n\r\nx"),
        9: ("response", None, "short\r\n\r\nx"),
        10**12: ("response", None, same),
    }
    assert read[3].payload_bytes == 1200
    files = [{f: open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.endswith(".warc.gz")} for folder in folders]
    assert files[0] == files[1] and len(files[0]) > 1
    warc.write_archives(pages.limit(0), os.path.join(scratch, "none"))
    assert warc.read_archives(spark, os.path.join(scratch, "none")).count() == 0


def test_page_ids_of_the_whole_range(spark, scratch):
    ids = [-(2**63), -5, *range(300), 10**15, 2**63 - 1]
    pages = spark.createDataFrame([(k, "u", f"{k} " * 100) for k in ids], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, os.path.join(scratch, "far"), shard_bytes=8_000).collect()
    assert {r.id: r.payload for r in warc.read_archives(spark, os.path.join(scratch, "far")).collect()} == {k: f"{k} " * 100 for k in ids}
    assert max(r.n_records for r in manifest) < 60 and len(manifest) >= 10


def test_clashing_columns_stay(spark):
    passage = "\n".join(" ".join(f"w{k}x{j}" for j in range(20)) for k in range(4))
    docs = spark.createDataFrame([(1, passage, 1, 2), (2, "own\n" + passage, 3, 4)], "doc_id long, text string, found_runs int, split_lines int")
    found = lines.without_repeated_runs(docs)
    assert found.columns == [*docs.columns, "n_removed_lines"]
    assert sorted(map(tuple, found.collect())) == [(1, passage, 1, 2, 0), (2, "own", 3, 4, 4)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        (0, None, 1), (1, [], 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [nan, 1.0], 1), (5, [inf, 1.0], 1),
        (6, [1.0, 0.0], 1), (7, [2.0, 0.0], 1), (8, [1.0, 0.0], 1), (9, [1.0, 0.1], 1), (10, [1.0, 0.0], 2),
        (11, [1.0, 0.0], None), (12, [1.0, 0.0], None), (13, [1.0, 0.0, 0.0], 1), (14, [0.0, 1.0], 1),
    ]
    rows = spark.createDataFrame([(*v, 0) for v in vectors], "vec_id long, embedding array<float>, label int, component int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.similar_vectors(rows).collect()}
    linked = {6, 7, 8, 9}
    assert found == {k: (3, 6) if k in linked else (0, k) for k, _, _ in vectors}
    assert embeddings.similar_vectors(rows.limit(0)).count() == 0


def test_corpus_pipeline_stages(spark, sf0001):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    import corpus_pipeline

    docs = documents(spark, [*TEXTS, " ".join(f"new{k}" for k in range(40))])
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf0001)
        if stage is not corpus_pipeline.training_ids:
            assert docs.columns == before.columns
        assert stage(spark, before.limit(0), sf0001).count() == 0
    assert 9 in {r.doc_id for r in docs.collect()}
