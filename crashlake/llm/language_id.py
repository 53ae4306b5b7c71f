"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes deep. A byte seen after a context costs its
share there; an unseen one pays the context's escape probability (as many escapes as different bytes
followed) and is looked up one context shorter, down to an even share of all bytes. The statistics are frozen
after training, so every step's code length is known beforehand and kept in a table: a text is scored
exactly by adding up table cells, for all languages at once, and the shortest code names its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.arrow_text import text_runs, text_slices

UNDETERMINED = "und"
#: The code length a byte of a text of n bytes may exceed that of a longer one by this over sqrt(n).
CHANCE_BITS = 5.0
#: Bytes as the trees see them: letters in lower case, digits as one, other ASCII characters as a space.
FOLDED = np.full(256, 0x20, dtype=np.uint8)
FOLDED[128:] = np.arange(128, 256)
FOLDED[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLDED[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLDED[ord("0") : ord("9") + 1] = ord("0")


def folded_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The folded bytes of all texts, three spaces in front of each, and where each text begins."""
    parts = [b"   " + text.encode("utf-8") for text in texts]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    return FOLDED[np.frombuffer(b"".join(parts), dtype=np.uint8)], starts


@dataclass
class LanguageModel:
    """Code lengths in bits: ``costs[state * symbols + next]`` has one per language.

    ``symbol`` numbers the bytes (0: never seen in training); ``state`` maps the last three symbols to the deepest
    context that the trees hold.
    """

    languages: list[str]
    symbols: int
    symbol: np.ndarray
    state: np.ndarray
    costs: np.ndarray

    def bits(self, texts: list[str]) -> np.ndarray:
        """Code length of each text under each language."""
        data, starts = folded_bytes(texts)
        symbol = self.symbol[data]
        n = self.symbols
        context = (symbol[:-3] * n + symbol[1:-2]) * n + symbol[2:-1]
        cells = self.state[context] * n + symbol[3:]
        step = np.zeros((len(symbol), len(self.languages)), dtype=np.float32)
        step[3:] = self.costs[cells]
        for k in range(3):
            step[starts + k] = 0
        return np.add.reduceat(step, starts, axis=0, dtype=np.float64)


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each run of four folded bytes occurs in the texts of each language: (lang, gram, n)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                data, starts = folded_bytes([t for t, x in zip(texts, langs) if x == lang])
                wide = data.astype(np.int64)
                grams = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
                inside = np.ones(len(data), dtype=bool)
                for k in range(3):
                    inside[starts + k] = False
                found, n = np.unique(grams[inside[3:]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), type=pa.string()), pa.array(found), pa.array(n)], ["lang", "gram", "n"])

    return labelled.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _with_escapes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of each next symbol (axis -2) per language (axis -1), falling back on the shorter context."""
    seen = (counts > 0).sum(axis=-2, keepdims=True)
    total = counts.sum(axis=-2, keepdims=True) + seen
    total = np.maximum(total, 1)
    escape = np.where(seen > 0, seen / total, 1.0)
    return np.where(counts > 0, counts / total, escape * shorter)


def _labelled_texts(labelled: DataFrame) -> DataFrame:
    return labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")


def train_language_model(labelled: DataFrame, rows_per_language: int = 2000, least: int = 40) -> LanguageModel:
    """Learn the trees from all rows of the columns ``text`` and ``lang``; those where either is null are left out.

    Three-byte contexts seen fewer than ``least`` times are cut from the trees. Of a language with more than ``rows_per_language``
    texts that many count for this, so that the trees and what reaches the driver don't grow with the corpus. Without any row
    the model knows no language.
    """
    texts = _labelled_texts(labelled)
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    grams = count_grams(texts).checkpoint()
    weight = F.lit(1.0)
    for language, size in sizes.items():
        weight = F.when(F.col("lang") == language, min(1.0, rows_per_language / size)).otherwise(weight)
    last = grams.groupBy("lang", F.col("gram").bitwiseAND(F.lit(0xFFFFFF)).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    before = F.shiftright("gram", 8).alias("context")
    often = grams.groupBy(before).agg(F.sum(F.col("n") * weight).alias("seen")).where(F.col("seen") >= least - 1e-6)
    whole = grams.select("*", before).join(often, "context", "left_semi").select("lang", "gram", "n").toPandas()

    def numbered(counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lang = np.searchsorted(languages, counts["lang"].to_numpy(dtype=str)) if languages else np.empty(0, dtype=np.int64)
        return counts["gram"].to_numpy(dtype=np.int64), lang, counts["n"].to_numpy(dtype=np.float64)

    grams, lang, weight = numbered(last)
    seen = np.unique([(grams >> shift) & 255 for shift in (16, 8, 0)])
    symbol = np.zeros(256, dtype=np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1

    two = np.zeros((n, n, n, len(languages)))
    np.add.at(two, (*(symbol[(grams >> shift) & 255] for shift in (16, 8, 0)), lang), weight)
    none = _with_escapes(two.sum(axis=(0, 1)), np.full((n, len(languages)), 1 / n))
    one = _with_escapes(two.sum(axis=0), none[None])
    two = _with_escapes(two, one[None]).reshape(n * n, n, len(languages))

    grams, lang, weight = numbered(whole)
    parts = [symbol[(grams >> shift) & 255] for shift in (24, 16, 8, 0)]
    context = (parts[0] * n + parts[1]) * n + parts[2]
    deep, place = np.unique(context, return_inverse=True)
    state = np.tile(np.arange(n * n, dtype=np.int32), n)
    three = np.zeros((len(deep), n, len(languages)))
    np.add.at(three, (place, parts[3], lang), weight)
    three = _with_escapes(three, two[deep % (n * n)])
    state[deep] = n * n + np.arange(len(deep), dtype=np.int32)
    costs = -np.log2(np.concatenate([two, three])).reshape((n * n + len(deep)) * n, len(languages)).astype(np.float32)
    return LanguageModel(languages, n, symbol, state, costs)


def identify(text: Column, model: LanguageModel) -> Column:
    """Predict the language of a column of whole texts: a struct of ``lang_pred``, ``score`` and ``least_bits``.

    The score is the share of the named language if each language's weight is 2 to the power of minus its code
    length. It only compares the learnt languages; ``least_bits`` tells how well the named one fits: the code length a byte,
    less what chance may add in a text of that length. A null text, one without a letter, and any text under a model without
    languages is ``und`` with score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, least_bits double")
    def identified(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for part in parts:
            names, scores = np.full(len(part), UNDETERMINED, dtype=object), np.zeros(len(part))
            least = np.zeros(len(part))
            done = 0
            for texts in text_runs(part):
                known = np.array([i for i, t in enumerate(texts) if model.languages and any(map(str.isalpha, t))], dtype=np.int64)
                if len(known):
                    bits = model.bits([texts[i] for i in known])
                    names[done + known] = np.array(model.languages, dtype=object)[bits.argmin(axis=1)]
                    scores[done + known] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                    sizes = np.array([len(texts[i].encode("utf-8")) for i in known])
                    least[done + known] = bits.min(axis=1) / sizes - CHANCE_BITS / np.sqrt(sizes)
                done += len(texts)
            yield pd.DataFrame({"lang_pred": names, "score": scores, "least_bits": least})

    # Marked so that the optimizer evaluates it once, not again for each filter on its result.
    return identified.asNondeterministic()(text.cast("string"))


def most_bits(labelled: DataFrame, model: LanguageModel, outer: float = 0.01) -> DataFrame:
    """How many ``least_bits`` the texts of each language have at most: (lang_pred, most_bits).

    From the median to the quantile ``outer`` of all distinct texts above it, and half as far again.
    """
    found = _labelled_texts(labelled).select("lang", F.xxhash64("text").alias("hash"), identify(F.col("text"), model).alias("p"))
    found = found.where("lang = p.lang_pred").dropDuplicates(["lang", "hash"])
    ends = F.percentile_approx("p.least_bits", [0.5, 1 - outer], 10_000)
    return found.groupBy("p.lang_pred").agg((ends[1] + (ends[1] - ends[0]) / 2).alias("most_bits"))


def in_fold(key: Column, fold: int, folds: int) -> Column:
    """Whether a key belongs to one of the folds dealt out by the CRC-32 of the key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))
