"""The pipeline's stages on a small corpus with odd rows, made up for the test."""

import glob
import random

from pyspark.sql import functions as F

import corpus_pipeline
from crashlake.session import FREE_SHUFFLES_CONF, freed_shuffles, shared_dir
from tests.llm.test_corpus_operators import some_text


def test_language_stage_drops_unknown_languages_and_corrects_labels(spark):
    rng = random.Random(9)
    sounds = {"aa": ("tra", "mon", "kel", "is"), "bb": ("ñi", "ado", "que", "lo"), None: ("sch", "ung", "zwj", "pf")}
    rows = [(some_text(rng, 80, sounds[lang]), lang) for lang in ("aa", "bb") for _ in range(60)]
    # Letter noise made up for the test.
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=600))
    rows += [(some_text(rng, 80, sounds["aa"]), "bb"), (some_text(rng, 80, sounds["bb"]), None), (some_text(rng, 80, sounds[None]), None), (noise, None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {**{i: row[1] for i, row in enumerate(rows[:120])}, 120: "aa", 121: "bb"}


def test_a_corpus_without_labels_keeps_its_documents(spark):
    rng = random.Random(12)
    docs = spark.createDataFrame([(i, some_text(rng, 80), None) for i in range(50)], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs.withColumn("n_chars", F.length("text")), "").checkpoint()
    assert docs.count() == 50


def test_near_duplicates_are_told_apart_by_row(spark):
    rng = random.Random(10)
    first, second, third = (some_text(rng, 60) for _ in range(3))
    rows = [(1, first), (2, first + " mon"), (2, second), (3, third), (3, second + " tra"), (None, third + " kel"), (None, None), (None, None), (4, " "), (5, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (2, second), (3, third), (None, None), (4, " "), (5, " ")], key=str)


def test_stages_keep_clean_documents_and_one_of_each_group(spark):
    rng = random.Random(8)
    clean = [some_text(rng, 60) for _ in range(12)]
    secret = f'{some_text(rng, 60)} password = "k3yk3yk3y9"'
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean + [clean[0], secret])]
    rows += [rows[3], (90, None, None, None, None), (91, "", "en", "s", 0), (92, "1 2 3", "en", "s", 5), (None, some_text(rng, 60), None, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns
    kept = docs.collect()
    assert sorted((r.doc_id for r in kept), key=str) == sorted([*range(12), 13, None], key=str)
    assert next(r for r in kept if r.doc_id == 13).text.endswith(' [secret]"')
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_quality_stage_stores_no_texts(spark):
    rng = random.Random(13)
    docs = spark.createDataFrame([(i, some_text(rng, 60), "en") for i in range(20)] + [(20, "1 2 3", "en"), (21, None, None)], "doc_id long, text string, lang string")
    folder = shared_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{folder}/*-*"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_sound_texts(spark, docs, "").collect()) == list(range(20))
    stored = [path for path in set(glob.glob(f"{folder}/*-*")) - before if glob.glob(f"{path}/*.parquet")]
    assert stored and all({"text", "doc"}.isdisjoint(spark.read.parquet(path).columns) for path in stored)


def test_shuffles_are_freed_only_inside(spark):
    before = spark.conf.get(FREE_SHUFFLES_CONF, None)
    with freed_shuffles(spark):
        assert spark.conf.get(FREE_SHUFFLES_CONF) == "true"
    assert spark.conf.get(FREE_SHUFFLES_CONF, None) == before
