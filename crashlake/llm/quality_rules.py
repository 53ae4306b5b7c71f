"""Quality rules for texts: counts of words, symbols and repeats, and how well a public tokenizer fits the text.

A vocabulary learnt from ordinary writing meets a fairly constant number of characters a token in each
language. Texts full of symbols, codes or noise need more tokens, endless repeats fewer. How far the measures
range is taken from all texts of a language, and a text is rejected outside that band; short texts, whose averages
vary more, get more room. Texts without a language are held against all languages in their script.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrow_text import RememberedUnits, Words, text_runs
from crashlake.llm.sentencepiece_codec import SPACE, cut_at_spaces, default_model
from crashlake.operators import checked_broadcast

SYMBOLS = "#*$%&|<>"
WINDOW = 5
WHITE = " \t\n\r\x0b\x0c"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, token_entropy double, script string, text_hash long"
)
#: Letters lie below this code point.
LETTERS_END = 0x34000


@lru_cache(maxsize=2)
def _tokenizer(model_file: str) -> tuple[RememberedUnits, np.ndarray]:
    """Remembered ids by what follows a space, and which ids stand for single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    space = [model.piece_to_id(SPACE)]
    units = RememberedUnits(lambda unit: np.array(model.encode(unit) if unit else space, dtype=np.int32).tobytes(), limit=150_000)
    return units, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


@lru_cache(maxsize=1)
def _scripts() -> tuple[np.ndarray, list[str | None]]:
    """The number of each code point's script, 0 for all but letters, and the scripts' names."""
    numbers: dict[str | None, int] = {None: 0}
    script = np.zeros(LETTERS_END + 1, dtype=np.uint16)
    for code in range(LETTERS_END):
        if chr(code).isalpha():
            script[code] = numbers.setdefault(unicodedata.name(chr(code), "OTHER").split(" ")[0], len(numbers))
    return script, list(numbers)


def main_script(text: str) -> str | None:
    """The script of most letters, by the first word of their Unicode names; None without a letter."""
    if text.isascii():
        return "LATIN" if any(map(str.isalpha, text)) else None
    script, names = _scripts()
    times = np.zeros(len(names), dtype=np.int64)
    for start in range(0, len(text), 1 << 20):
        codes = np.frombuffer(text[start : start + (1 << 20)].encode("utf-32-le"), dtype=np.uint32)
        times += np.bincount(script[np.minimum(codes, LETTERS_END)], minlength=len(names))
    times[0] = 0
    return names[int(times.argmax())]


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8"), digest_size=8).digest(), "little", signed=True)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def repeated_words(windows: np.ndarray, words: int) -> int:
    """Words inside windows that occur twice or more; ``windows`` hashes the words from each word on."""
    full = max(words - WINDOW + 1, 0)
    _, place, times = np.unique(windows[:full], return_inverse=True, return_counts=True)
    again = times[place] > 1
    covered = np.zeros(words, dtype=bool)
    if again.any():
        for k in range(WINDOW):
            covered[k : k + full] |= again
    return int(covered.sum())


def token_measures(ids: np.ndarray, characters: int, is_byte: np.ndarray) -> tuple[int, float, float, float]:
    """Tokens, characters a token, share of byte tokens and entropy as a share of what as many tokens can have."""
    count = len(ids)
    if count == 0:
        return 0, 0.0, 0.0, 0.0
    _, times = np.unique(ids, return_counts=True)
    share = times / count
    entropy = float(-(share * np.log2(share)).sum() / np.log2(max(count, 2)))
    return count, characters / count, float(is_byte[ids].mean()), entropy


def measure(text: Column, model_file: str | None = None) -> Column:
    """A struct of :data:`MEASURES` for a column of whole texts; null counts as empty."""
    model_file = model_file or default_model()

    @F.pandas_udf(MEASURES)
    def measured(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        units, is_byte = _tokenizer(model_file)
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for part in parts:
            rows: list[tuple] = []
            for texts in text_runs(part):
                words = Words(pa.array(texts, type=pa.string()), symbols=SYMBOLS)
                windows = words.windows(WINDOW)
                for i, t in enumerate(texts):
                    first, last = words.bounds[i], words.bounds[i + 1]
                    ids = np.frombuffer(b"".join(map(units.__getitem__, cut_at_spaces(t))), dtype=np.int32)
                    base = (last - first, words.characters[i], words.symbols[i], repeated_lines(t), repeated_words(windows[first:last], last - first))
                    rows.append(base + token_measures(ids, len(t), is_byte) + (main_script(t), text_hash(t)))
            yield pd.DataFrame(rows, columns=names)

    # Marked so that the optimizer evaluates it once, not again for each filter on its result.
    return measured.asNondeterministic()(text.cast("string"))


def short_text_room() -> Column:
    """By what share the averages of a text of n tokens may miss those of a longer one: 1.5 / sqrt(n)."""
    return F.lit(1.5) / F.sqrt(F.greatest("n_tokens", F.lit(1)))


def highest_fertility() -> Column:
    return F.col("chars_per_token") * (1 + short_text_room())


def lowest_fertility() -> Column:
    return F.col("chars_per_token") / (1 + short_text_room())


def lowest_byte_share() -> Column:
    return F.col("byte_share") - short_text_room()


def fit_bands(measured: DataFrame, group: str = "lang", outer: float = 0.01) -> DataFrame:
    """The band of the token measures for each language, and for each script the widest of its languages.

    A band reaches from the median to the quantile ``outer`` of the distinct texts on that side, and half as far again: about
    three and a half standard deviations. Texts that the fixed rules reject, or with over one symbol in ten words, don't count.
    """
    plain = measured.where(~fixed_rules_fail() & (10 * F.col("n_symbols") <= F.col("n_words")))
    texts = plain.select(
        F.col(group).alias("band_group"),
        F.when(F.col(group).isNull(), F.col("script")).alias("band_script"),
        "script",
        "text_hash",
        "token_entropy",
        highest_fertility().alias("highest"),
        lowest_fertility().alias("lowest"),
        lowest_byte_share().alias("bytes"),
    ).dropDuplicates(["band_group", "band_script", "text_hash"])

    def end(name: str, share: float) -> Column:
        found = F.percentile_approx(name, [share, 0.5], 10_000)
        return found[0] + (found[0] - found[1]) / 2

    bands = texts.groupBy("band_group", "band_script").agg(
        F.mode("script", True).alias("script"),
        end("highest", outer).alias("low"),
        end("lowest", 1 - outer).alias("high"),
        end("bytes", 1 - outer).alias("bytes"),
        F.percentile_approx("token_entropy", 0.5).alias("entropy"),
    )
    own = F.struct("band_group", "band_script")
    unnamed = F.struct(F.lit(None).cast("string").alias("band_group"), F.col("script").alias("band_script"))
    return (
        bands.select(F.explode(F.array(own, unnamed)).alias("of"), "low", "high", "bytes", "entropy")
        .groupBy("of.band_group", "of.band_script")
        .agg(
            F.min("low").alias("low_chars_per_token"),
            F.max("high").alias("high_chars_per_token"),
            F.max("bytes").alias("high_byte_share"),
            F.min("entropy").alias("usual_token_entropy"),
        )
    )


def fixed_rules_fail() -> Column:
    """Too short, or more than a fifth of the words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge(measured: DataFrame, bands: DataFrame, group: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts.

    Characters a token and the share of bytes must lie in the band of the text's language, or of its script without one,
    give or take the room for short texts. Entropy may not fall under half its usual value.
    """
    fits = (
        (highest_fertility() >= F.col("low_chars_per_token"))
        & (lowest_fertility() <= F.col("high_chars_per_token"))
        & (lowest_byte_share() <= F.col("high_byte_share"))
        & (F.col("token_entropy") >= F.col("usual_token_entropy") / 2)
    )
    script = F.when(F.col(group).isNull(), F.col("script"))
    found = measured.join(checked_broadcast(bands.checkpoint()), F.col(group).eqNullSafe(F.col("band_group")) & script.eqNullSafe(F.col("band_script")), "left")
    found = found.withColumn("base_failed", fixed_rules_fail())
    return found.withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True))).drop("band_group", "band_script")
