"""Token counts against the tokenizers library, on texts made up for these tests."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crashlake.llm.token_counts import TokenCounter, count_tokens, length_table, special_strings

NAME = "byte_bpe_50k"
PARTS = ["a", "é", "'s", "'", " ", "\n", "\t", " ", "  ", "1", "٣", "!", "—", "\x1c", "\x85", "word", " the", "<|endoftext|>", "<|", " ", "　", "漢", "\r\n", "😀", "​", "'re", "X"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{NAME}.json"))


def test_counts_equal_the_library(library):
    folder = os.environ["TOKENIZER_DIR"]
    counter = TokenCounter(folder, NAME, length_table(folder, NAME), special_strings(folder, NAME))
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(20_000)]
    assert counter.count(pa.array(texts)).tolist() == [len(e.ids) for e in library.encode_batch(texts)]
    assert counter.count(pa.array(["z", *texts])[1:]).tolist() == counter.count(pa.array(texts)).tolist()


def test_long_texts_are_counted_in_parts(library):
    folder = os.environ["TOKENIZER_DIR"]
    counter = TokenCounter(folder, NAME, length_table(folder, NAME), [])
    texts = ["Some words, é and 12 more.\n " * 60_000, "x" * 1_500_000, " " * 700_000 + "y", None]
    got = counter.count(pa.array(texts))
    assert got.tolist() == [len(library.encode(t or "").ids) for t in texts]


def test_any_table_gives_the_same_counts(spark, library):
    texts = [None, "", " ", "the cat <|endoftext|> sat", "Qwrtz qwrtz", "the cat <|endoftext|> sat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = {i: len(library.encode(t or "").ids) for i, t in enumerate(texts)}
    for frequent in (None, [], [" qwrtz", "the"]):
        got = count_tokens(docs, frequent=frequent)
        assert {r.doc_id: r.n_tokens for r in got.collect()} == want
    assert count_tokens(docs.where("false")).count() == 0
    assert "Exchange" not in count_tokens(docs.coalesce(1))._jdf.queryExecution().executedPlan().toString().split("ArrowEvalPython")[0]
