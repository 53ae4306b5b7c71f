"""Stages from raw documents to packed training sequences.

Each takes (spark, docs, data_dir) and works on all documents that the one before it kept; all but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.arrow_text import bound_batches
from crashlake.llm.language_id import UNDETERMINED, identify, most_bits, train_language_model
from crashlake.llm.near_duplicates import near_duplicate_groups
from crashlake.llm.packing import pack_documents
from crashlake.llm.quality_rules import fit_bands, judge, measure
from crashlake.llm.secret_scan import mask_secrets
from crashlake.llm.spread import pick
from crashlake.operators import checked_broadcast
from crashlake.session import freed_shuffles, shared_dir

#: Score from which a predicted language replaces the one that a document came with.
SURE = 0.999


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to the folder that the cluster shares, so that it is computed once and survives lost executors."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def keep_sound_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    The verdict rests on text and language alone. Only the measures are stored, with a digest of both that finds the rejected documents.
    """
    bound_batches(spark)
    content = F.col("lang").isNull(), "lang", "text"
    digest = {f"digest_{seed}": F.xxhash64(F.lit(seed), *content) for seed in (1, 2)}
    measured = docs.select(*(c.alias(name) for name, c in digest.items()), "lang", measure(F.col("text")).alias("m"))
    measured = written(measured.select(*digest, "lang", "m.*"), "text-measures")
    rejected = judge(measured, fit_bands(measured)).where("NOT kept").select(*digest).distinct().checkpoint()
    return pick(docs.withColumns(digest), rejected, [*digest], "left_anti").drop(*digest)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the corpus labels, or with no clear best one.

    Those without a language, or with another than a sure prediction, are labelled with the predicted one. A corpus without any
    label has no languages to tell apart, and all its documents stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    named = docs.select(F.struct(*docs.columns).alias("doc"), identify(F.col("text"), model).alias("p")).select("doc", "p.*")
    named = named.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5))
    fitting = named.join(checked_broadcast(most_bits(docs, model).checkpoint()), "lang_pred").where("least_bits <= most_bits")
    lang = F.when(F.col("doc.lang").isNull() | (F.col("score") >= SURE), F.col("lang_pred")).otherwise(F.col("doc.lang"))
    return fitting.select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, so different texts under one id all stay, and rows without an id take
    part as well. Of texts without a word only exact copies of the whole row go.
    """
    with freed_shuffles(spark):
        # Written, as the numbers could change if a lost executor made Spark compute them again.
        rows = written(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
        groups = near_duplicate_groups(rows, key="row_number").select("row_number", "component_id")
        wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        ids = rows.select("row_number", "doc_id", F.when(wordless, F.struct(*docs.columns)).alias("content")).join(groups, "row_number")
        ids = ids.withColumn("component_id", F.when(F.col("content").isNull(), F.col("component_id"))).checkpoint()
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))["row_number"].alias("row_number")
        kept = ids.groupBy("component_id", "content").agg(first)
        others = ids.select("row_number").join(kept, "row_number", "left_anti").checkpoint()
    return pick(rows, others, ["row_number"], "left_anti").drop("row_number")


def mask_secret_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts and count the characters anew."""
    return docs.withColumn("text", mask_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences of 1,024 tokens."""
    return pack_documents(docs)
