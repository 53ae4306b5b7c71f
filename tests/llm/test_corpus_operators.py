"""Corpus operators against brute-force versions, exact round trips and hand-made answers."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.llm import near_duplicates, queries, spread, url_filter
from crashlake.llm.byte_bpe import byte_bpe
from crashlake.llm.language_id import identify, train_language_model
from crashlake.llm.license_scan import TEMPLATES, NoticeMatcher, license_files
from crashlake.llm.packing import pack_documents
from crashlake.llm.quality_rules import fit_bands, judge, measure
from crashlake.llm.secret_scan import SecretFinder, default_ranks, find_secrets, mask_secrets
from crashlake.llm.sentencepiece_codec import encode_texts
from crashlake.llm.sharding import jump_hash, shard_rows
from crashlake.llm.url_filter import Rule, judge_urls, spread_trust
from crashlake.llm.vector_search import nearest_vectors
from tests.conftest import data_dir

#: Odd texts made up for these tests: nulls, blanks, marks, rare characters, repeats and one very long text.
ODD = [None, "", " ", "  a  b ", "\n\n x\n", "▁x ▁", "日本語 ☃ 😀", "a\x00b", "é é ﬁ", "word " * 30_000, "x" * 50_000, "<|endoftext|> </s>", "   three   spaces", "1 2\t3"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def some_text(rng, n, syllables=("tra", "mon", "kel", "is", "or", "ven", "da", "lu")):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_sentencepiece_ids_equal_the_library(spark):
    import sentencepiece

    rng = random.Random(3)
    parts = [" ", "  ", "the", "ing", "é", "\n", "☃", "aaaa", "==", "ß", "他", "\t", "▁", "12"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(500)]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in encode_texts(documents(spark, texts)).collect():
        expected = library.encode(texts[row.doc_id] or "")
        assert row.token_ids == expected
        assert row.decoded == library.decode(expected)


def test_packing_places_every_id_once_without_padding(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(5)
    texts = ODD + [some_text(rng, rng.randint(0, 900)) for _ in range(60)]
    pieces = pack_documents(documents(spark, texts).repartition(3)).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["tokens"]), dtype="<u4")
        assert ids.tolist() == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert set(own["doc_tokens"]) == {len(ids)}
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == (held["length"].cumsum() - held["length"]).tolist()
        total = int(held["length"].sum())
        assert total <= 1024 and total & (total - 1) == 0


def test_remembered_words_give_the_tokenizer_ids():
    tokenizer = byte_bpe(os.environ["TOKENIZER_DIR"])
    rng = random.Random(9)
    for _ in range(2000):
        text = "".join(rng.choices([" ", "\n", "  ", "it's", "'ll", "A1", "...", "é", " ", "\x1c", "\x85", "　", "x", "☃"], k=9))
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_jump_hash_moves_rows_only_into_a_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 17)
    assert ((before == after) | (after == 16)).all()
    assert 0.8 / 17 < (after == 16).mean() < 1.2 / 17
    assert np.bincount(before, minlength=16).min() > 1000


def test_shards_number_their_rows_without_gaps(spark):
    rows = [(i % 700 if i % 5 else None, "x" if i % 3 else None, 7) for i in range(2000)]
    found = shard_rows(spark.createDataFrame(rows, "doc_id long, note string, slot int"), 16).toPandas()
    assert len(found) == 2000
    for _, held in found.groupby("shard"):
        assert sorted(held["slot"]) == list(range(len(held)))
    assert (found.groupby("doc_id", dropna=False)["shard"].nunique() == 1).all()
    assert shard_rows(spark.createDataFrame([], "doc_id long"), 4).count() == 0


def test_urls_follow_the_longest_rule_and_then_their_host(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "bad.net", "/")]
    link = '<a href="http://{}/x">'
    pages = [
        (1, "http://A.Example.ORG/es/1?q", link.format("good.net")),
        (2, "https://example.org/en#/es/", None),
        (3, "http://bad.net/", ""),
        (4, "http://friend.net/p", link.format("bad.net") * 3),
        (5, "http://good.net/", "<a href='/own'>"),
        (6, None, None),
        (7, "no scheme", "<a href=//bad.net>"),
        (8, "http://notorg/", ""),
        (9, "http://x.org", ""),
    ]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("example.org", "/en", "org/", "allow"),
        3: ("bad.net", "/", "bad.net/", "block"),
        4: ("friend.net", "/p", None, "block"),
        5: ("good.net", "/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("notorg", "/", None, "allow"),
        9: ("x.org", "", None, "allow"),
    }


def test_distrust_spreads_whatever_other_hosts_hold(spark):
    seeds = spark.createDataFrame([("hot.org", "trust", 1e6), ("bad.net", "distrust", 50.0)], "host string, kind string, score double")
    links = spark.createDataFrame([("a.net", "b.net", 1), ("b.net", "c.net", 1), ("c.net", "bad.net", 1)], "source string, target string, links long")
    found = {(r.host, r.kind): r.score for r in spread_trust(seeds, links).collect()}
    expected = {(host, "distrust"): 7.5 * 0.85**n for n, host in enumerate(["bad.net", "c.net", "b.net", "a.net"])}
    assert found == pytest.approx({("hot.org", "trust"): 1.5e5, **expected})


@pytest.mark.parametrize("sent", [1_000_000, 3])
def test_trust_equals_the_solved_equations(spark, monkeypatch, sent):
    monkeypatch.setattr(url_filter, "SENT_KEYS", sent)
    monkeypatch.setattr(spread, "CROWD", 4)
    draw = np.random.default_rng(3)
    links = np.triu(draw.integers(1, 4, (12, 12)) * (draw.random((12, 12)) < 0.4), 1)
    links[0, 1:] = 1
    links[5, 2] = 2
    rows = [(f"h{a}", f"h{b}", int(links[a, b])) for a, b in zip(*np.nonzero(links))]
    seeds = [("h0", "trust", 40.0), ("h3", "trust", 2.0), ("h9", "distrust", 7.0)]
    found = spread_trust(spark.createDataFrame(seeds, "host string, kind string, score double"), spark.createDataFrame(rows, "source string, target string, links long"))
    found = {(r.host, r.kind): r.score for r in found.collect()}
    expected = {}
    for kind, flow in (("trust", links), ("distrust", links.T)):
        passed = 0.85 * flow / np.maximum(flow.sum(axis=1, keepdims=True), 1)
        start = np.zeros(12)
        for host, of, score in seeds:
            start[int(host[1:])] += 0.15 * score * (of == kind)
        expected |= {(f"h{i}", kind): v for i, v in enumerate(np.linalg.solve(np.eye(12) - passed.T, start)) if v > 1e-12}
    assert found == pytest.approx(expected, rel=1e-3)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": ("tra", "mon", "kel"), "bb": ("ñi", "ado", "que"), "cc": ("sch", "ung", "ei")}
    rows = [(i, some_text(rng, 40, sounds[lang]), lang) for i, lang in enumerate(list(sounds) * 40)]
    model = train_language_model(spark.createDataFrame(rows + [(998, None, "aa"), (999, "x", None)], "doc_id long, text string, lang string"))
    tried = [(lang, some_text(rng, 5, parts)) for lang, parts in sounds.items() for _ in range(30)] + [("und", t) for t in (None, "", "123 !?", "☃")]
    found = spark.createDataFrame(tried, "lang string, text string").select("lang", identify(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in found)
    empty = train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert spark.range(1).select(identify(F.lit("abc"), empty).alias("p")).first().p.lang_pred == "und"


def test_held_out_accuracy_on_the_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    joined = queries.predict_languages(spark, folder).join(docs, "doc_id").where("held_out")
    assert joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_secrets_by_shape_and_by_token_efficiency(spark):
    # All credentials here are made up.
    key = "q8Zr2LxV0nTb7WkYc5Jd9Ms4"
    texts = {
        f'é Token = "abcdefgh1" and password: short': ["assign:2:20"],
        f"AKIA{'Q' * 12} AKIAQQ": ["access:0:16"],
        f"sum {'0a' * 20} id": ["hex:4:44"],
        f"see {key} here": ["random:4:28"],
        f"commit {'0A' * 20} and 123e4567-e89b-12d3-a456-426614174000": [],
        "internationalisation_of_the_configuration_2": [],
        "secret: token: abcdefghij": [],
        "": [],
    }
    frame = documents(spark, [*texts, None])
    found = frame.select("doc_id", find_secrets(F.col("text")).alias("s"), mask_secrets(F.col("text")).alias("m")).orderBy("doc_id").collect()
    assert [[f"{s.kind}:{s.start}:{s.end}" for s in r.s] for r in found] == [*texts.values(), []]
    assert found[3].m == "see [secret] here" and found[-1].m is None


def test_random_keys_are_found_at_every_length_and_behind_paths():
    finder, rng = SecretFinder(default_ranks(), 1.9), random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for alphabet in (letters, letters + "0123456789", letters[:26] + "0123456789"):
        for length in (16, 19, 24, 40):
            # Keys made up for the test.
            keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]
            assert sum(finder.spans(f"see {k} here") == [(4, 3, 4 + length)] for k in keys) > 0.95 * 300
            path = "/srv/applications/configuration/production/"
            assert sum(finder.spans(path + k) in ([(len(path), 3, len(path) + length)], [(0, 3, len(path) + length)]) for k in keys) > 0.95 * 300
    for plain in ("internationalisation", "getElementsByClassName", "2015-01-05_10-00", "/usr/local/share/applications", "CONFIGURATION_OF_THE_SERVER"):
        assert finder.spans(plain) == []


def test_lists_of_digests_take_linear_time():
    import time

    text = "\n".join(f"{i:064x}  file_number_{i}.txt" for i in range(100_000))
    start = time.process_time()
    assert len(SecretFinder(default_ranks(), 1.9).spans(text)) == 100_000
    assert time.process_time() - start < 30


def test_quality_counts_equal_a_plain_count(spark):
    rng = random.Random(4)
    repeated = some_text(rng, 6)
    texts = ODD + [some_text(rng, 50) for _ in range(20)] + [f"{repeated}\n{some_text(rng, 9)} #*\n{repeated}\n \n \n{repeated}", "% " * 40, "kX9#q|Z7$ " * 3 + "@@ ~~ ^^ §§ ¶¶ ŧŧ øø đđ ħħ ŋŋ " * 2]
    docs = documents(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    measured = docs.select("doc_id", "lang", measure(F.col("text")).alias("m")).select("doc_id", "lang", "m.*")
    for row in judge(measured, fit_bands(measured)).collect():
        text = texts[row.doc_id] or ""
        tokens = words(text)
        windows = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        times = {w: 0 for w in windows}
        for w in windows:
            times[w] += 1
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(tokens), sum(map(len, tokens)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        failed = len(tokens) < 10 or 100 * len(covered) > 20 * len(tokens)
        assert row.base_failed == failed and (not failed or not row.kept)
        if len(ODD) <= row.doc_id < len(ODD) + 20:
            assert row.kept


def test_long_texts_are_held_against_the_spread_of_their_language(spark):
    rng = random.Random(6)
    styles = [("the", "ing", "water", "of", "people"), ("zug", "qua", "vex", "jor", "kli"), ("дом", "вода", "люди", "ни", "мир")]
    clean = [(some_text(rng, 3000, style), lang) for lang in ("xx", None) for style in styles for _ in range(6)]
    copies = [(some_text(rng, 3000, styles[0]), lang) for lang in ("xx", None)] * 40
    # Noise made up for the test.
    noise = [("".join(rng.choices("#$%&*|<>~^ qXz97", k=20_000)), lang) for lang in ("xx", None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(clean + copies + noise)], "doc_id long, text string, lang string")
    measured = docs.select("doc_id", "lang", measure(F.col("text")).alias("m")).select("doc_id", "lang", "m.*")
    kept = {r.doc_id for r in judge(measured, fit_bands(measured)).where("kept").collect()}
    assert kept == set(range(len(clean + copies)))


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicate_groups_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = ["", None, " \n", "One two", "one TWO", "one two three"]
    for _ in range(12):
        base = some_text(rng, rng.choice([12, 40, 90])).split()
        for _ in range(rng.randint(1, 14)):
            edited = list(base)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = some_text(rng, 1)
            texts.append(" ".join(edited[rng.randint(0, 2) :]))
            base = edited if rng.random() < 0.5 else base
    found = near_duplicates.near_duplicate_groups(documents(spark, texts), size, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_groups(texts, size, percent)


def test_crowded_groups_are_grouped_alike_when_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(spread, "CROWD", 3)
    rng = random.Random(1)
    base, other = some_text(rng, 60), some_text(rng, 60)
    passage = some_text(rng, 40)
    texts = [base] * 12 + [None, "", other] + [f"{base} {some_text(rng, 2)}" for _ in range(12)] + [f"{passage} {some_text(rng, 30)}" for _ in range(12)]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_groups(texts, 5, 80)


def test_texts_of_one_key_tie_their_groups_together(spark):
    rng = random.Random(2)
    one, two = some_text(rng, 20), some_text(rng, 20)
    rows = [(1, one), (5, one), (5, two), (5, None), (3, two), (7, None)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (3, 1), (5, 1), (5, 1), (5, 1), (7, 7)]


def test_spread_join_equals_a_plain_join(spark):
    rows = spark.range(1000).select((F.col("id") % 7 % 3).alias("k"), F.col("id").alias("v"))
    others = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c")], "k long, w string")
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    for how in ("inner", "left"):
        dealt = spread.spread_join(rows, others, counts, ["k"], 50, deal="v", how=how)
        assert sorted(map(str, dealt.collect())) == sorted(map(str, rows.join(others, "k", how).collect()))


def test_near_duplicates_of_empty_and_repeated_rows(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(rows).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == [(2, 2), (4, 2), (4, 2), (None, None)]


@pytest.mark.parametrize("sizes", [(0, 3), (250, 270), (3000, 3600), (3000, 50)])
def test_spreads_bound_the_common_members(spark, sizes):
    draw = np.random.default_rng(5)
    common = draw.integers(0, 1 << 63, min(sizes) // 2, dtype=np.uint64)
    left, right = (np.unique(np.concatenate([common, draw.integers(0, 1 << 63, n - len(common), dtype=np.uint64)])) for n in sizes)
    row = spark.createDataFrame([(near_duplicates.spread_of(left).tolist(), near_duplicates.spread_of(right).tolist())], "a array<int>, b array<int>")
    bound = row.select(near_duplicates.common_at_most("a", "b")).first()[0]
    assert bound is None if sizes == (3000, 50) else len(common) <= bound <= min(sizes)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 120).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in near_duplicates.components(edges).collect()} == {0}


def test_components_send_no_tables_while_no_node_is_crowded(spark, monkeypatch):
    # A star around 0, one around 100 that a chain ties to it, and a pair apart.
    edges = [(0, i) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(39, 50), (50, 129), (200, 201)]
    df = spark.createDataFrame(edges, "a long, b long")
    expected = {n: 200 if n >= 200 else 0 for edge in edges for n in edge if n not in (0, 200)}
    assert "Join" not in near_duplicates.with_least(df, 40, 40)._jdf.queryExecution().executedPlan().toString()
    assert dict(near_duplicates.components(df).collect()) == expected
    monkeypatch.setattr(spread, "CROWD", 5)
    assert dict(near_duplicates.components(df).collect()) == expected
    assert near_duplicates.components(df.limit(0)).collect() == []


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[40] *= 3
    vectors[100:160] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, []), (None, [1.0] * 16), (9020, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, block_rows=1000).toPandas()
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        order = np.lexsort((np.arange(3000), -scores.round(9)))[:20]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["vec_id"]], atol=1e-12)
        hits += len(set(order) & set(own["vec_id"]))
    assert set(found["query_id"]) == set(range(0, 3000, 20))
    assert hits / (150 * 20) >= 0.9
    assert found[found["query_id"] == 40].sort_values("rank")["vec_id"].tolist() == list(range(100, 120))


def test_licences_are_named_or_inherited(spark):
    files = [
        (1, "r/LICENSE", "MIT\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        (2, "r/a/b/x.py", "import os"),
        (3, "r/a/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        (4, "r/a/b/y.py", "# This work is licensed under the GNU General Public License, version 3.\ncode = 1"),
        (5, "s/z.py", None),
        (6, "r/top.py", ""),
        (7, None, "Released under the MIT License."),
        (8, "r/ab/x.py", "the of and"),
        (9, "r/vendor/LICENSE", "All rights reserved."),
        (10, "r/vendor/lib/x.py", "import os"),
    ]
    found = {r.doc_id: (r.license, r.origin) for r in license_files(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert found == {
        1: ("MIT", "own"),
        2: ("Apache-2.0", "inherited"),
        3: ("Apache-2.0", "own"),
        4: ("GPL-3.0", "own"),
        5: (None, None),
        6: ("MIT", "inherited"),
        7: ("MIT", "own"),
        8: ("MIT", "inherited"),
        9: (None, None),
        10: (None, None),
    }


def test_neighbouring_licences_get_their_own_names():
    gnu = (
        "# This program is free software; you can redistribute it and/or modify it under the terms of the {} as published by\n"
        "# the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
    )
    texts = {
        gnu.format("GNU General Public License", 2): "GPL-2.0",
        gnu.format("GNU General Public License", 3): "GPL-3.0",
        gnu.format("GNU Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("GNU Affero General Public License", 3): "AGPL-3.0",
        gnu.format("GNU General Public License", 4): None,
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY-NC-SA 4.0": None,
        "Licensed under CC BY 3.0": None,
        bsd: "BSD-2-Clause",
        bsd + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "BSD-3-Clause",
    }
    matcher = NoticeMatcher(TEMPLATES)
    assert {text: matcher.best(f"x = 1\n\n{text}\n\nimport os", 0.6)[0] for text in texts} == texts


def test_digests_of_the_packed_ids(spark):
    folder = data_dir("sf0.001")
    first = queries.pack_corpus(spark, folder).where("doc_id = 0 AND start = 0").first()
    text = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = 0").first().text
    ids = byte_bpe(os.environ["TOKENIZER_DIR"]).encode(text) + bytes(4)
    assert first.ids_crc32 == zlib.crc32(ids[: 4 * first.length])


def test_every_labelled_text_counts_for_the_languages(spark):
    from crashlake.llm import language_id

    # Made-up texts; a single one has the letter q.
    rows = [("aa", f"one word {i} and more words") for i in range(300)] + [("bb", f"uno dos {i} tres cuatro") for i in range(300)] + [("aa", "qqq")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.train_language_model(docs, rows_per_language=20)
    assert model.symbol[ord("q")] > 0
    limits = {r.lang_pred: r.most_bits for r in language_id.most_bits(docs, model, outer=0.0).collect()}
    bits = docs.select("lang", language_id.identify(F.col("text"), model).alias("p")).where("lang = p.lang_pred").select("lang", "p.least_bits").collect()
    assert all(r.least_bits <= limits[r.lang] for r in bits) and len(limits) == 2
