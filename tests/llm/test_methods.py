"""The operators against brute force, exact round trips and known answers."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from marketpanel.llm import components, embeddings, licenses, lines, mixing, near_duplicates, pieces, queries, toxicity


def smallest_reachable(ids, links):
    component = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 199), (199, 200)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({x for link in links for x in link}, links)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    sets = [{tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} for w in (t.lower().split() for t in texts)]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=3, percent=85).collect()
    assert links and {r.doc_id: r.component_id for r in found} == smallest_reachable(range(len(texts)), links)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in enumerate(sets)}


def test_sketches_tell_similar_pairs_from_related_ones():
    rng = np.random.default_rng(3)
    limits = near_duplicates.sketch_limits(0.85)
    for size in (30, 300, 3_000, 30_000):
        shared = {"alike": [], "related": []}
        for _ in range(40):
            for kind, similarity in (("alike", 0.86), ("related", 0.55)):
                both = int(np.ceil(size * 2 * similarity / (1 + similarity)))
                members = rng.integers(0, 2**63, 2 * size - both, dtype=np.uint64)
                a, b = (near_duplicates.odd_sketch(np.sort(s)) for s in (members[:size], members[-size:]))
                limit = limits[min(int(2 * size / 1.85) + 1, near_duplicates.LARGEST_UNION)]
                shared[kind].append(int(np.bitwise_count(a ^ b).sum()) <= limit)
        assert all(shared["alike"])
        assert size < 300 or not any(shared["related"])


def test_large_parts_are_split_across_tasks(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([centres + 0.03 * rng.standard_normal(centres.shape) for _ in range(5)]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit @ unit.T >= 0.93, 1)).tolist()
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = embeddings.similar_vectors(rows, group_rows=100).collect()
    assert {r.vec_id: r.component_id for r in found} == smallest_reachable(range(len(vectors)), links)
    assert sum(r.n_links for r in found) == 2 * len(links)


def pairs_just_similar(n, common, seed):
    """``n`` vectors and for each another one with a cosine of 0.931, in labels whose vectors have a mean cosine of ``common``."""
    rng = np.random.default_rng(seed)
    own, apart = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, n, 63)))
    apart -= (apart * own).sum(axis=1, keepdims=True) * own
    apart /= np.linalg.norm(apart, axis=1, keepdims=True)
    cosine = (0.931 - common) / (1 - common)
    near = cosine * own + np.sqrt(1 - cosine**2) * apart
    return np.concatenate([np.hstack([np.full((n, 1), np.sqrt(common)), np.sqrt(1 - common) * x]) for x in (own, near)])


def test_trees_bring_similar_vectors_together():
    for n, common in ((100, 0.0), (2_000, 0.0), (2_000, 0.8)):
        vectors, rng = pairs_just_similar(n, common, 3), np.random.default_rng(4)
        together, compared = np.zeros(n, bool), 0
        trees = embeddings.trees_needed(2 * n, 1 - common, 0.93)
        for _ in range(trees):
            for leaf in embeddings.leaves(vectors, np.arange(2 * n), rng):
                inside = np.zeros(2 * n, bool)
                inside[leaf] = True
                together |= inside[:n] & inside[n:]
                compared += len(leaf) ** 2
                assert len(leaf) <= embeddings.LEAF_ROWS
        assert together.mean() > 0.98
        assert compared < (0.9 if common else 0.7) * (2 * n) ** 2


def test_recall_within_and_across_tasks(spark):
    n = 400
    rows = [(k + 10_000 * label, v.tolist(), label) for label, common in ((1, 0.0), (2, 0.8)) for k, v in enumerate(pairs_just_similar(n, common, label))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for group_rows in (20_000, 300):
        found = {r.vec_id: r.component_id for r in embeddings.similar_vectors(table, group_rows=group_rows).collect()}
        for label in (1, 2):
            joined = [found[k + 10_000 * label] == found[k + n + 10_000 * label] for k in range(n)]
            assert np.mean(joined) >= 0.95


def test_repeated_passages_go_and_short_ones_stay(spark):
    passage = [" ".join(f"p{k}x{j}" for j in range(13)) for k in range(4)]
    short = "a short line that many documents share"
    texts = [
        "\n".join(["own a", *passage, short, "end a"]),
        "\n".join([short, "own b", *passage[:2], "", *passage[2:], "end b"]),
        "\n".join([*passage[:3], short]),
        "\n".join([" ".join(passage), "own d"]),
        "\n".join([" ".join(passage), short, " ".join(passage)]),
    ]
    found = lines.without_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {0: texts[0], 1: f"{short}\nown b\nend b", 2: texts[2], 3: texts[3], 4: short}


def test_pieces_equal_the_library():
    table = pieces.ChunkTable(queries.piece_model_file(), max_chunks=3)
    model = SentencePieceProcessor(model_file=queries.piece_model_file())
    texts = ["", " ", "  ", "a", " a", "a ", "a  b", "▁a▁ b", "\n a\t b\n\n", "<s> </s> <0x0A>", "日本語 ﬁ é \x00", "   x   y   ", " a　b"]
    for _ in range(2):
        assert [ids.tolist() for ids in table.encode(texts)] == model.encode(texts, add_bos=True, add_eos=True)


def test_swapped_group_names_do_not_change_the_score(spark):
    # Made-up labels in which one group is mentioned only in toxic texts.
    rows = [(k, "1", f"awful muslims w{k}" if k % 2 else f"awful w{k}") for k in range(100)]
    rows += [(k, "0", f"kind people w{k}") for k in range(100, 300)]
    labelled = spark.createDataFrame(rows, "id long, label string, text string")
    docs = spark.createDataFrame([(1, "muslims at home"), (2, "people at home"), (3, "awful people")], "doc_id long, text string")

    def scores(penalty):
        model = toxicity.train_toxicity(labelled, swap_penalty=penalty)
        return {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}

    free, held = scores(0.0), scores(10.0)
    assert held[1] - held[2] < 0.5 * (free[1] - free[2])
    assert held[3] > 0.5 > held[2]


def test_labels_without_any_telling_word(spark):
    labelled = spark.createDataFrame([(1, "1", "a b"), (2, "0", "c d"), (3, "0", None)], "id long, label string, text string")
    model = toxicity.train_toxicity(labelled)
    score = toxicity.toxicity_scores(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first().score
    assert 0.2 < score < 0.5


def test_patience_alignment_and_notices(spark):
    assert licenses.patience_alignment([1, 9, 2, 3, 8, 4], [1, 2, 3, 7, 4]) == [(0, 0), (2, 1), (3, 2), (5, 4)]
    texts = ["é Released, under the MIT license! bye", "Licensed under CC BY-NC 4.0.", "the license under version", "released under a MIT License"]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    notices = {r.doc_id: [(n.license, texts[r.doc_id][n.begin : n.end]) for n in r.notices] for r in found.collect()}
    assert notices == {0: [("MIT", "Released, under the MIT license")], 1: [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")], 2: [], 3: [("MIT", "released under a MIT")]}


def licenses_in(spark, texts):
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[n.license for n in r.notices] for r in sorted(found, key=lambda r: r.doc_id)]


def test_every_notice_of_a_text_is_found(spark):
    cc, nc, mit = "Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", licenses.NOTICES["MIT"][-1]
    texts = [f"{nc} Some words between. {cc}", f"{cc} {cc} Licensed under the CC BY 4.0.", f"{mit}. {mit.replace('hereby', '')} and {mit}"]
    assert licenses_in(spark, texts) == [["CC-BY-NC-4.0", "CC-BY-4.0"], ["CC-BY-4.0"] * 3, ["MIT"] * 3]


def test_neighbouring_licenses_are_told_apart(spark):
    gnu = "modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
        " * Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
        " documentation and/or other materials provided with the distribution."
    )
    third = " * Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    disclaimer = ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    texts = {
        gnu.format("General", "2"): ["GPL-2.0"],
        gnu.format("General", "3"): ["GPL-3.0"],
        gnu.format("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu.format("Lesser General", "3"): ["LGPL-3.0"],
        gnu.format("Affero General", "3"): ["AGPL-3.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.": ["GPL-2.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This work is licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": ["CC-BY-NC-ND-3.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        bsd + disclaimer: ["BSD-2-Clause"],
        bsd + third + disclaimer: ["BSD-3-Clause"],
        bsd.partition(":")[0]: ["BSD"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    }
    assert dict(zip(texts, licenses_in(spark, list(texts)), strict=True)) == texts


def test_rates_reach_the_targets(spark):
    rows = [(k, 10 + k, [1.0, 0.0] if k % 3 else [0.3, 0.7]) for k in range(300)]
    members = spark.createDataFrame(rows, "id long, n_words long, posterior array<double>")
    for least in (0.0, 1.0):
        rated = mixing.document_rates(members, [0.5, 0.5], least).collect()
        words = [sum(r.rate * r.n_words * r.posterior[k] for r in rated) for k in range(2)]
        assert min(r.rate for r in rated) >= least
        assert abs(words[0] / sum(words) - 0.5) < 0.001


def test_words_of_odd_text():
    from marketpanel.llm.words import WordReader

    words = list(WordReader(lower=True, chunk_bytes=8).chunks(pa.array(["A b", None, "", "a b \x0bB", "a b"])))
    hashes = [w.hashes[lo:hi].tolist() for w in words for lo, hi in zip(w.first[:-1], w.first[1:], strict=True)]
    assert hashes[0] == hashes[4] and hashes[1] == hashes[2] == [] and hashes[3][1] == hashes[0][1]
    assert len(hashes[3]) == 2


def test_notices_with_insertions_and_short_wordings(spark):
    words = licenses.NOTICES["MIT"][-1].split()
    inserted = " ".join([*words[:9], *(f"x{k}" for k in range(12)), *words[9:20], *(f"y{k}" for k in range(60)), *words[20:]])
    texts = [
        inserted, "Distributed under the MIT License", "Dual licensed under MIT and Apache 2.0", "Available under CC BY 4.0",
        "// SPDX-License-Identifier: GPL-2.0", "This is free and unencumbered software released into the public domain.",
        "made available under the terms of the Eclipse Public License v2.0", "Distributed under the Boost Software License, Version 1.0.",
        "Released under CC0 1.0", "licensed " + "word " * 300 + "under " + "word " * 300 + "the MIT License",
    ]
    assert licenses_in(spark, texts) == [
        ["MIT"], ["MIT"], ["MIT", "Apache-2.0"], ["CC-BY-4.0"], ["GPL-2.0"], ["Unlicense"], ["EPL-2.0"], ["BSL-1.0"], ["CC0-1.0"], [],
    ]


def test_texts_with_a_common_template_are_not_grouped(spark, monkeypatch):
    rng = np.random.default_rng(8)
    template = " ".join(f"t{k}" for k in range(300))
    texts = [(k, template + " " + " ".join(f"w{x}" for x in rng.integers(0, 10**9, 130))) for k in range(150)]
    groups = []
    monkeypatch.setattr(near_duplicates, "connected_components", lambda edges: groups.append(edges.count()) or components.connected_components(edges))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), shingle_words=3, percent=85)
    assert found.where("not kept").count() == 0
    assert groups[0] < 15
