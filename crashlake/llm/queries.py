"""Queries over the corpus tables: each applies one operator, with production parameters, to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.hard_negatives import mine_hard_negatives
from crashlake.llm.language_id import identify, in_fold, train_language_model
from crashlake.llm.near_duplicates import near_duplicate_groups
from crashlake.llm.packing import pack_documents
from crashlake.llm.quality_rules import fit_bands, judge, measure
from crashlake.llm.secret_scan import find_secrets
from crashlake.llm.sentencepiece_codec import encode_texts
from crashlake.llm.sharding import shard_rows
from crashlake.llm.token_counts import count_tokens
from crashlake.llm.url_filter import Rule, judge_urls
from crashlake.llm.vector_search import nearest_vectors
from crashlake.llm.whitening import quantised, usable, whiten
from crashlake.session import shared_dir
from crashlake.sources.tables import read_input

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text they decode to."""
    encoded = encode_texts(read_input(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 by its id, its place there, and the shard it would have among 17."""
    sized = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(sized, 16).withColumn("law", F.lit("key"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 1,024 tokens, with a digest of each piece's ids."""
    packed = pack_documents(read_input(spark, data_dir, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model of the labelled ones outside the held-out third."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 1, 3)
    model = train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.lang_pred", "p.score")


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known shape, a digest of these spans, and all spans."""
    found = read_input(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("secrets"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and token measures, and whether it is kept."""
    shared_dir(spark)
    docs = read_input(spark, data_dir, "documents")
    measured = docs.select("doc_id", "lang", measure(F.col("text")).alias("m")).select("doc_id", "lang", "m.*").checkpoint()
    return judge(measured, fit_bands(measured)).drop("lang", "script", "text_hash")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on four words at 85 percent."""
    return near_duplicate_groups(read_input(spark, data_dir, "documents"), size=4, percent=85)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or by the standing of its host."""
    return judge_urls(read_input(spark, data_dir, "pages"), URL_RULES)


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read_input(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading principal components of every embedding, with unit variance over the distinct ones."""
    vectors = read_input(spark, data_dir, "embeddings").where(usable("embedding"))
    white = whiten(vectors.select("vec_id", quantised("embedding", 64, 1_000_000).alias("x")))
    each = white.select("vec_id", "count", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.col("count").alias("n"), "deviation", "c.whitened", "c.explained", "identity_error"
    )


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh one has its label moved on by one."""
    vectors = read_input(spark, data_dir, "embeddings").where(usable("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.select("vec_id", label.alias("label"), quantised("embedding", 256).alias("x")), F.col("vec_id") % 100 == 0)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = count_tokens(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
