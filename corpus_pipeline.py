"""From raw documents to packed training sequences, in five stages.

``run`` writes every stage's result as Parquet below the folder that the cluster shares and reads it back for the
next, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crashlake.llm.corpus_stages import keep_known_languages, keep_one_of_each_group, keep_sound_texts, mask_secret_strings, pack_sequences
from crashlake.session import shared_dir
from crashlake.sources.tables import read_input

STAGES = [
    ("quality rules", keep_sound_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secret_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_input(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
