"""Corpus operators against brute force, the libraries they stand in for, and exact round trips."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from derrick.llm import (decontamination, fm_index, licenses, mixing, near_duplicates, quality, queries, sharding,
                         token_counts, token_store, vector_search, warc)
from derrick.llm.common import load, new_folder, words
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, shard string"
LONG = " ".join(f"word{i} and{i % 7}" for i in range(9000))
PROSE = " ".join(f"w{i * i % 101}x{i}" for i in range(200))
# Invented rows: nulls in every column, empty and long texts, repeated rows and ids, and a column named as a result.
ODD = [(1, "All rights reserved, cc-BY. General\nPublic licence", "en", "a", "x"), (2, None, None, None, None), (3, "", "en", "a", "x"),
       (None, "no id", "en", "a", "x"), (5, LONG, "de", "b", "x"), (6, PROSE, "en", "a", "x"), (6, PROSE, "en", "a", "x"),
       (7, PROSE.replace("w", "W") + "!", "en", None, "x"), (7, "another text of id seven", "fr", "c", "x"), (9, "!!! ???", "en", "a", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("leaders", [near_duplicates.LEADERS, 1])  # with one leader, later rounds have much left to settle
def test_near_duplicate_classes_equal_those_of_all_pairs(spark, monkeypatch, leaders):
    monkeypatch.setattr(near_duplicates, "LEADERS", leaders)
    docs = load(spark, data_dir("sf0.01"), "documents").select("doc_id", "text")
    rows = docs.collect()
    shingles = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (words(r.text) for r in rows)]
    parent = list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, one in enumerate(shingles):
        for j, other in enumerate(shingles[:i]):
            if min(len(one), len(other)) >= 0.8 * max(len(one), len(other)) and len(one & other) >= 0.85 * len(one | other):
                parent[root(i)] = root(j)
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert len(found) == len(rows)
    for i, r in enumerate(rows):  # a little above the threshold, all links are found
        assert found[r.doc_id] == found[rows[root(i)].doc_id]
    assert len(set(found.values())) > 0.8 * len({root(i) for i in range(len(rows))})


def test_near_duplicates_of_odd_rows(odd, none):
    classes = {(r.doc_id, r.class_id) for r in near_duplicates.duplicate_classes(odd).collect()}
    assert classes == {(1, 1), (2, 2), (3, 2), (None, None), (5, 5), (6, 6), (7, 6), (7, 7), (9, 9)}
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns and kept.count() == 7
    assert near_duplicates.keep_one_of_each(none).count() == 0


def test_members_that_only_resemble_each_other_are_linked(spark):
    """Two texts at the rim of a group, alike but unlike the centre, become a class of their own."""
    centre = [f"word{i}" for i in range(400)]
    rim = [*centre[:330], *(f"other{i}" for i in range(70))]
    texts = [[*centre[:k], f"own{k}", *centre[k + 1:]] for k in range(0, 300, 10)] + [[*rim[:k], f"own{k}", *rim[k + 1:]] for k in (5, 205)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {i: 0 if i < 30 else 30 for i in range(32)}


def test_short_near_duplicates_equal_those_of_all_pairs(spark):
    """Texts of 8 to 29 words and copies with a similarity of 0.8 or little more: words dropped at the ends, or one replaced."""
    rng, texts = np.random.default_rng(3), []
    for n in np.repeat(np.arange(8, 30), 20):
        text = [f"word{i}" for i in rng.integers(0, 10_000, n)]
        cut = max(1, (n - 4) // 5)
        texts += [text, text[cut:], text[:-cut], ["other", *text[1:]]]
    shingles = [{tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    expected = list(range(len(texts)))
    for first in range(0, len(texts), 4):  # texts of different groups have no shingle in common
        for _ in range(4):
            for i in range(first, first + 4):
                for j in range(first, first + 4):
                    if 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]):
                        expected[i] = min(expected[i], expected[j])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_alignment_keeps_the_order_of_the_text():
    a = np.arange(100, dtype=np.uint64)
    assert near_duplicates.aligned_similarity(a, a) == 1
    assert near_duplicates.aligned_similarity(a, np.delete(a, [3, 50])) == 0.98
    assert near_duplicates.aligned_similarity(a, np.roll(a, 50)) == 0


def test_marks_never_hide_common_shingles():
    rng = np.random.default_rng(12)
    for n in (5, 300, 5000):
        one = rng.integers(0, 2 ** 63, n).astype(np.uint64)
        other = np.concatenate([one[rng.random(n) < 0.7], rng.integers(0, 2 ** 63, n // 4).astype(np.uint64)])
        bits = [np.unpackbits(near_duplicates.marks(x).view(np.uint8)).astype(bool) for x in (one, other)]
        bound = min(len(one) - (bits[0] & ~bits[1]).sum(), len(other) - (bits[1] & ~bits[0]).sum())
        assert len(np.intersect1d(one, other)) <= bound


def test_archives_round_trip(spark):
    page = "<p>" + "x" * 1200
    pages = spark.createDataFrame([(1, "http://a", page), (2, None, page), (3, "http://c\r\n", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
                                   (7, "u", warc.FRAME_END * 200)], "page_id long, url string, html string")
    path = new_folder(spark, "archives")
    warc.write_archives(pages, path)
    rows = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert all(r.problem is None for r in rows.values()) and len(rows) == 7
    kinds = {i: (rows[warc.record_id(i)].record_type, rows[warc.record_id(i)].refers_to) for i in range(1, 8)}
    assert kinds == {i: ("revisit", warc.record_id(3)) if i < 3 else ("response", None) for i in range(1, 8)}
    for i, _, html in pages.collect():
        r = rows[warc.record_id(i)]
        assert r.http_length == len(html or "") and r.payload_sha1 == hashlib.sha1((html or "").encode()).hexdigest()
        assert bytes(r.payload) == (b"" if i < 3 else (html or "").encode())
    empty = new_folder(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_damaged_archives_are_reported():
    record = warc._record(1, "u", "text", hashlib.sha1(b"text").hexdigest(), None)
    assert warc.parse_record(record)[-1] is None
    # Deliberately damaged copies of the record.
    assert "digest" in warc.parse_record(record.replace(b"\r\n\r\ntext", b"\r\n\r\ntexx"))[-1]
    assert "length" in warc.parse_record(record[:-5])[-1]
    import zstandard
    frame = zstandard.ZstdCompressor().compress(record)
    assert [p for _, p in warc.split_frames(frame + frame)] == [None, None]
    assert [p is None for _, p in warc.split_frames(frame + frame[:-3])] == [True, False]


def test_raking_meets_all_targets(spark):
    tokens, names = np.random.default_rng(0).integers(50, 100, (4, 3, 2)), ("a", "b", "c")
    shares = [[.1, .2, .3, .4], [.5, .3, .2], [.6, .4]]
    rows = [(*((str(i),) for i in cell), float(n)) for cell, n in np.ndenumerate(tokens)]
    cells = spark.createDataFrame(rows, ", ".join(f"{n} struct<value: string>" for n in names) + ", n double")
    targets = {n: F.element_at(F.array(*map(F.lit, s)), F.col("value").cast("int") + 1) for n, s in zip(names, shares)}
    raked = mixing.rake(cells, targets).toPandas()
    weighted = np.zeros(tokens.shape)
    for r in raked.itertuples():
        weighted[int(r.a["value"]), int(r.b["value"]), int(r.c["value"])] = r.n * r.weight
    for axis, share in enumerate(shares):
        assert np.allclose(weighted.sum(tuple({0, 1, 2} - {axis})) / weighted.sum(), share, atol=1e-5)


def test_drawn_documents_meet_the_targets_of_every_value(spark):
    """A third of the made-up rows are of one source; hundreds of small ones share the rest."""
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id % 3 = 0, 0, id % 700) as source", "if(xxhash64(id) % 4 = 0, 'ja', 'en') as lang", "1 + id % 7 as n")
    known = mixing.with_probabilities(docs, {"source": mixing.tempered(0.5), "lang": F.lit(1)}, F.col("n"))
    rows = known.withColumn("drawn", mixing.is_drawn(0, "doc_id")).toPandas()
    assert len(rows) == 60_000 and rows.probability.max() == 1
    rows["weighted"] = rows.n * rows.probability
    for column, power in (("source", 0.5), ("lang", 0)):
        wanted = rows.groupby(column).n.sum() ** power
        assert np.allclose(rows.groupby(column).weighted.sum() / rows.weighted.sum(), wanted / wanted.sum(), rtol=1e-4)
    drawn = rows[rows.drawn].groupby("lang").n.sum()
    assert abs(drawn["en"] / drawn.sum() - 0.5) < 0.03


def test_mixture_of_odd_rows(odd, none):
    rows = queries.mixed(odd).collect()
    assert len(rows) == len(ODD) and all(0 < r.probability <= 1 for r in rows)
    assert queries.mixed(none).count() == 0


def test_quality_on_held_out_documents(spark):
    directory = data_dir("sf0.1")
    labels = load(spark, directory, "labels").where(quality.held_out())
    scored = queries.document_quality(spark, directory).join(labels, "doc_id").select("predicted", "quality").toPandas()
    assert len(scored) > 500 and (scored.predicted == scored.quality).mean() > 0.98


def test_quality_without_labels_or_texts(odd, none):
    model = quality.train(none, none.select("doc_id", F.lit(1).alias("quality")))
    assert {r.score for r in quality.score(odd, model).collect()} == {0.5}
    assert quality.score(none, model).count() == 0


@pytest.mark.parametrize("query_rows", [vector_search.QUERY_ROWS, 7])
def test_nearest_vectors_against_brute_force(spark, monkeypatch, query_rows):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:200] = vectors[0]  # a common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [1.0] * 3)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 100 = 0", share=1.0).collect()
    by_query = {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in range(0, 3000, 100)}
    assert {r.query_id for r in found} == set(by_query)
    for query, near in by_query.items():
        exact = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        best = [int(i) for i in np.lexsort((np.arange(3000), exact)) if i != query][:10]
        assert [i for i, _ in near] == best and np.allclose([s for _, s in near], exact[best])
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_recall_of_a_partial_search(spark):
    vectors = load(spark, data_dir("sf0.1"), "embeddings")
    part, whole = ({(r.query_id, r.vec_id) for r in vector_search.nearest(vectors, "vec_id % 50 = 0", share=s).collect()} for s in (vector_search.VISITED_SHARE, 1.0))
    assert len(part & whole) >= 0.9 * len(whole)


def test_recall_where_only_a_share_is_visited(spark):
    vectors = np.random.default_rng(4).normal(size=(20_000, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest(table, "vec_id % 200 = 0").collect()}
    exact = {(q, int(i)) for q in range(0, 20_000, 200) for i in ((vectors - vectors[q]) ** 2).sum(1).argsort()[1:11]}
    assert 0.9 * len(exact) <= len(found & exact) < len(exact)  # some are missed, so the search was partial


def test_shards_are_even_and_gapless(spark, odd, none):
    rows = sharding.shuffle_to_shards(spark.range(0, 1003, 1, 5).withColumn("slot", F.lit("old")), 16).collect()
    assert sorted(r.id for r in rows) == list(range(1003))
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) == 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert sharding.shuffle_to_shards(odd, 3).count() == len(ODD) and sharding.shuffle_to_shards(none, 3).count() == 0


def test_counts_to_shards_follow_the_hypergeometric_distribution():
    drawn = Counter(sharding.communication_matrix([4, 6], [5, 5], seed)[0][0] for seed in range(4000))
    for k, ways in enumerate((6, 60, 120, 60, 6)):  # choose(4, k) * choose(6, 5 - k) of choose(10, 5) = 252
        assert abs(drawn[k] / 4000 - ways / 252) < 0.03


def test_license_phrases_and_rules(odd, none):
    rows = {r.text: r for r in licenses.scan_licenses(odd).collect()}
    one = rows[ODD[0][1]]
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (8, 2, 0, 3, "cc-by,reserved")
    assert rows[None].n_words == 0 and rows[None].labels == "" and rows[None].first_word is None
    assert licenses.scan_licenses(none).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"), ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
    ("the GNU General Public License, version 3.", "gpl,gpl-3.0"), ("GNU Lesser General Public License", "gpl,lgpl"),
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"), ("SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl-2.1"),
    ("Permission is hereby granted, free of charge, to any\nperson obtaining a copy", "mit"), ("Redistribution and use in source and binary forms", "bsd"), ("Released under the MIT License. See the BSD licence", "bsd,mit"), ("an apache helicopter without a licence", "")])
def test_contained_detections_give_way(spark, text, labels):
    assert licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first().labels == labels


#: A name of each licence family as texts state it.
NAMES = {
    "afl": "Academic Free License", "agpl": "GNU Affero General Public License", "apache": "Apache Software License", "apsl": "Apple Public Source License",
    "artistic": "Artistic License", "beerware": "Beerware License", "bsd-0-clause": "BSD Zero Clause License", "bsd-2-clause": "2-Clause License",
    "bsd-3-clause": "3-Clause License", "bsd": "BSD License", "bsl": "Boost Software License", "busl": "Business Source License", "cc-by": "CC BY license",
    "cc-by-nc": "CC BY NC license", "cc-by-nc-nd": "CC BY NC ND license", "cc-by-nc-sa": "CC BY NC SA license", "cc-by-nd": "CC BY ND license",
    "cc-by-sa": "CC BY SA license", "cc0": "CC0 license", "cddl": "Common Development and Distribution License", "cecill": "CeCILL license",
    "cpal": "Common Public Attribution License", "cpl": "Common Public License", "ecl": "Educational Community License", "epl": "Eclipse Public License",
    "eupl": "European Union Public License", "gfdl": "GNU Free Documentation License", "gpl": "GNU General Public License", "isc": "ISC License",
    "lgpl": "GNU Lesser General Public License", "lppl": "LaTeX Project Public License", "mit": "Expat License", "mpl": "Mozilla Public License",
    "ms-pl": "Microsoft Public License", "ms-rl": "Microsoft Reciprocal License", "ncsa": "NCSA Open Source License", "odbl": "Open Database License",
    "ofl": "SIL Open Font License", "osl": "Open Software License", "openssl": "OpenSSL License", "php": "PHP License", "postgresql": "PostgreSQL License",
    "psf": "Python Software Foundation License", "public-domain": "Public Domain", "unlicense": "Unlicense", "upl": "Universal Permissive License",
    "w3c": "W3C Software License", "wtfpl": "WTFPL license", "zlib": "zlib License", "zpl": "Zope Public License"}


def test_tags_and_wrapped_names_of_all_families(spark):
    rows = []
    for family, _, _, versions in licenses.FAMILIES:
        full = "-".join([family, *versions.split()[-1:]])
        rows += [(f"SPDX-License-Identifier: {full.upper()}", full), (NAMES[family].replace(" ", "\n"), family)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "text string, expected string")).collect()
    assert [(r.text, r.expected) for r in found if r.expected not in {one.label for one in r.licenses}] == []


@pytest.mark.parametrize("text, label", [
    ("Creative Commons Attribution 4.0", "cc-by-4.0"), ("Creative\nCommons Attribution", "cc-by"), ("released under the 3-clause BSD", "bsd-3-clause"),
    ("simplified BSD", "bsd-2-clause"), ("0BSD", "bsd-0-clause"), ("released under the 2-clause", "bsd-2-clause"), ("new BSD", "bsd-3-clause"),
    ("CC-BY-SA 4.0", "cc-by-sa-4.0"), ("CC0", "cc0"), ("Apache 2.0", "apache-2.0"), ("beer-ware", "beerware"), ("CeCILL 2.1", "cecill-2.1"),
    ("public\ndomain", "public-domain"), ("WTFPL", "wtfpl")])
def test_names_without_the_word_licence(spark, text, label):
    assert licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first().labels.split(",")[-1] == label


def test_full_text_index_finds_all_places():
    sequence = np.append(np.random.default_rng(2).integers(0, 4, 500), 0)
    index = fm_index.FMIndex(sequence, 4)
    phrases = np.array([[1, 2], [3, 3], [2, 1]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        places = np.flatnonzero((sequence[:-1] == phrase[0]) & (sequence[1:] == phrase[1]))
        assert sorted(index.locate(np.arange(low, high))) == places.tolist()


@pytest.mark.parametrize("block_bytes", [1 << 25, 2000])
def test_benchmark_passages_against_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = load(spark, data_dir("odd"), "documents").select("doc_id", "text")
    short = spark.createDataFrame([(-1, "the and"), (-2, ""), (-3, None)], "item_id long, text string")
    benchmark = load(spark, data_dir("odd"), "benchmark").union(short)
    windows = {}
    for item, text in benchmark.collect():
        found = words(text)
        for i in range(max(min(1, len(found)), len(found) - 12)):
            windows.setdefault(tuple(found[i:i + 13]), set()).add(str(item))
    marked = {r.doc_id: r for r in decontamination.mark_passages(docs, benchmark).collect()}
    for doc, text in docs.collect():
        found, hit, items = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(found) - length + 1):
                if of := windows.get(tuple(found[i:i + length])):
                    items |= of
                    hit.update(range(i, i + length))
        assert (marked[doc].n_words, marked[doc].n_hit, marked[doc].item_ids) == (len(found), len(hit), sorted(items))


def test_token_counts_equal_the_library(spark, odd):
    from tokenizers import Tokenizer, models, pre_tokenizers
    file = queries.tokenizer_file("piece_bpe_32k.model")
    pieces = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)] + token_counts.read_pieces(file)
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = ["", " ", "  a  b", "한글 \U0001f600\U0001f600 x\n\ny\t", *(r.text for r in load(odd.sparkSession, data_dir("sf0.001"), "documents").select("text").collect())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, file).collect()}
    assert [counts[i] for i in range(len(texts))] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.count_tokens(odd, file).count() == len(ODD)


def test_stored_tokens_equal_the_library(spark, none):
    from tokenizers import Tokenizer
    file = queries.tokenizer_file("word_bpe_49k.json")
    library, start = Tokenizer.from_file(file), 0
    # The first texts are made up to hold what a word-by-word encoder could get wrong.
    texts = ["İstanbul J̌ Σας it's O'Neil's don't... 12.5% <|endoftext|> x", "<|EndOfText|>!", "x\x1cy  z　q Ⅷ ²³ ᄒ", None, "",
             *(r.text for r in load(spark, data_dir("odd"), "documents").select("text").collect())]
    # Marks next to full stops and commas, in all orders: the tokenizer keeps some of them together.
    rng = np.random.default_rng(10)
    bits = ["“hello”.", "« bonjour ».", "„ja“,", "a", "B", "é", "3", "…", ".", ",", " ", "  ", "\n", "'s", "×", "İ", "中文", "。", "x.", "Y, ", "’", "\u0301", "!?"]
    texts += ["".join(rng.choice(bits, rng.integers(1, 12))) for _ in range(4000)]
    path = new_folder(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), path, file, 1)
    for r in token_store.with_checksum(token_store.read_tokens(spark, path)).orderBy("doc_id").collect():
        ids = np.array(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = new_folder(spark, "tokens")
    token_store.write_tokens(none, empty, file, 1)
    assert token_store.read_tokens(spark, empty).count() == 0
