"""Token counts of whole texts by a two-tier lookup of pre-token lengths, without a shuffle.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with the space before it, a number, a run
of signs) and merges bytes inside each alone, so a text has as many tokens as its pre-tokens together. The lengths
of frequent pre-tokens are broadcast in one compact hash table; each Python worker encodes the others once and
remembers them. Texts are cut and looked up with array operations, never word by word, and stay in their partition.

Which pre-tokens are frequent is known without reading the corpus: they are in the tokenizer's own vocabulary, as
it was learnt from frequencies. The table only saves work; the counts are the same with any table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrow_text import SLICE_BYTES, bound_batches, span_hashes
from crashlake.llm.byte_bpe import byte_bpe

#: Pre-tokens that a worker remembers, about 100 MB.
CACHED_LENGTHS = 1_000_000

JOINED, WHITE, LETTER, DIGIT, SIGN = range(5)
# Kinds of bytes. Apostrophes begin contractions, and bytes outside ASCII are parts of letters, signs or white
# space: no cut is made beside a JOINED byte, but in front of white space.
_KIND = np.full(256, SIGN, dtype=np.uint8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_KIND[0x30:0x3A] = DIGIT
_KIND[[*range(0x1C, 0x20), ord("'"), *range(0x80, 0x100)]] = JOINED
_KIND[[0x20, *range(0x09, 0x0E)]] = WHITE


def _may_end_white(data: np.ndarray) -> np.ndarray:
    """Where a byte may be the last one of white space outside ASCII, or is a separator that may count as such."""
    found = (data >= 0x1C) & (data < 0x20)
    if data.max(initial=0) >= 0x80:
        found[1:] |= (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
        lead, middle, last = data[:-2], data[1:-1], data[2:]
        found[2:] |= (lead == 0xE1) | ((lead == 0xE3) & (middle == 0x80))
        found[2:] |= (lead == 0xE2) & ((middle == 0x81) | (middle == 0x80) & ((last < 0x90) | (last >= 0xA8)))
    return found


def pre_token_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where to cut UTF-8 texts so that every piece has the tokens it has in its text.

    Each cut lies between two pre-tokens; pieces of several pre-tokens remain where that isn't certain from the
    bytes alone. ``begins`` are the first bytes of the texts.
    """
    kind = _KIND[data]
    starts = np.zeros(len(data), dtype=bool)
    before, here = kind[:-1], kind[1:]
    starts[1:] = (here == WHITE) & (before != WHITE) & ~_may_end_white(data)[:-1]
    starts[1:] |= (here > WHITE) & (before > WHITE) & (here != before)
    starts[begins] = True
    # A single line break or tab in front of a word is a pre-token of its own; a space belongs to the word.
    starts[1:] |= (here > WHITE) & (before == WHITE) & (data[:-1] != 0x20) & starts[:-1]
    return np.flatnonzero(starts)


class LengthTable:
    """A compact hash table from pre-token hashes to numbers of tokens."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        hashes, first = np.unique(hashes, return_index=True)
        size = 1 << max(4, (2 * len(hashes)).bit_length())
        self.hashes, self.lengths = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.uint16)
        waiting, step = np.arange(len(hashes)), 0
        while len(waiting):
            slot = self._slots(hashes[waiting], step)
            free = np.flatnonzero(self.lengths[slot] == 0)
            _, chosen = np.unique(slot[free], return_index=True)
            placed = free[chosen]
            self.hashes[slot[placed]] = hashes[waiting[placed]]
            self.lengths[slot[placed]] = lengths[first[waiting[placed]]]
            waiting, step = np.delete(waiting, placed), step + 1

    def _slots(self, hashes: np.ndarray, step: int) -> np.ndarray:
        return ((hashes + np.uint64(step)) & np.uint64(len(self.hashes) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The length of each pre-token, 0 where the table doesn't hold it."""
        found, waiting, step = np.zeros(len(hashes), dtype=np.int64), np.arange(len(hashes)), 0
        while len(waiting):
            slot = self._slots(hashes[waiting], step)
            hit = self.hashes[slot] == hashes[waiting]
            found[waiting[hit]] = self.lengths[slot[hit]]
            waiting, step = waiting[~hit & (self.lengths[slot] > 0)], step + 1
        return found


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of texts without nulls, and where each text begins and the last ends."""
    held = texts.cast(pa.large_binary())
    bounds = np.frombuffer(held.buffers()[1], dtype=np.int64)[held.offset : held.offset + len(held) + 1]
    data = np.frombuffer(held.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def _ranges(data: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Parts of about ``limit`` bytes that end between an ASCII letter and a space, where no pre-token goes on."""
    start = 0
    while start < len(data):
        end, reach = start + limit, 4096
        while end < len(data):
            low = max(start + 1, end - reach)
            cuts = np.flatnonzero((data[low:end] == 0x20) & (_KIND[data[low - 1 : end - 1]] == LETTER))
            if len(cuts):
                end = low + int(cuts[-1])
                break
            end, reach = (end, limit) if reach < limit else (end + limit, 4096)
        yield start, min(end, len(data))
        start = end


def length_table(folder: str, name: str, frequent: Iterable[str] | None = None) -> LengthTable:
    """Lengths of frequent pre-tokens; by default of all strings in the tokenizer's vocabulary."""
    ranks = byte_bpe(folder, name).ranks
    if frequent is None:
        frequent = [token.decode("utf-8") for token in ranks.token_byte_values() if _is_text(token)]
    strings = [text for text in frequent if text]
    lengths = np.array([len(ranks.encode_ordinary(text)) for text in strings], dtype=np.int64)
    data, bounds = _cut(pa.array(strings, type=pa.string()))
    short = lengths < 1 << 16
    return LengthTable(span_hashes(data, bounds[:-1], bounds[1:])[short], lengths[short])


def _is_text(token: bytes) -> bool:
    return token.decode("utf-8", errors="ignore").encode("utf-8") == token


def special_strings(folder: str, name: str) -> list[str]:
    """Strings that the tokenizer reads as one token wherever they stand."""
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as file:
        return [token["content"] for token in json.load(file)["added_tokens"]]


@lru_cache(maxsize=1)
def worker_cache(folder: str, name: str) -> dict[int, int]:
    """Lengths of encoded pre-tokens by their hash; a Python worker keeps them from task to task."""
    return {}


class TokenCounter:
    """Token counts by a table of frequent pre-tokens and the worker's cache of the others."""

    def __init__(self, folder: str, name: str, table: LengthTable, specials: list[str]):
        self.bpe, self.table, self.specials = byte_bpe(folder, name), table, specials
        self.cache = worker_cache(folder, name)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        data, bounds = _cut(texts)
        total = np.zeros(len(texts), dtype=np.int64)
        for start, end in _ranges(data, SLICE_BYTES):
            part = data[start:end]
            inside = bounds[np.searchsorted(bounds, start) : np.searchsorted(bounds, end)] - start
            first = pre_token_starts(part, np.append(inside, 0))
            text = np.searchsorted(bounds, first + start, side="right") - 1
            total += np.bincount(text, weights=self._lengths(part, first), minlength=len(total)).astype(np.int64)
        for special in self.specials:
            for row in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                total[row] = self._with_specials(texts[int(row)].as_py(), self.specials)
        return total

    def _lengths(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        after = np.append(first[1:], len(data))
        hashes = span_hashes(data, first, after)
        lengths = self.table.find(hashes)
        missed = np.flatnonzero(lengths == 0)
        if len(missed):
            units, one, again = np.unique(hashes[missed], return_index=True, return_inverse=True)
            found = list(map(self.cache.get, units.tolist()))
            new = [place for place, length in enumerate(found) if length is None]
            if len(self.cache) + len(new) > CACHED_LENGTHS:
                self.cache.clear()
            places, content = missed[one[new]], data.tobytes()
            for place, unit, begin, end in zip(new, units[new].tolist(), first[places].tolist(), after[places].tolist()):
                found[place] = self.cache[unit] = len(self.bpe.ids(content[begin:end].decode("utf-8")))
            lengths[missed] = np.array(found, dtype=np.int64)[again]
        return lengths

    def _with_specials(self, text: str, specials: list[str]) -> int:
        """Tokens of a text in which special strings count as one token each and are never merged with others."""
        if not specials:
            return len(self.bpe.ids(text))
        parts = text.split(specials[0])
        return len(parts) - 1 + sum(self._with_specials(part, specials[1:]) for part in parts)


def count_tokens(
    docs: DataFrame, text: str = "text", name: str = "n_tokens", tokenizer: str = "byte_bpe_50k", tokenizer_dir: str | None = None, frequent: Iterable[str] | None = None
) -> DataFrame:
    """``docs`` with the number of tokens of every whole text in the column ``name``.

    Counts are those of the ``tokenizers`` library for ``<tokenizer>.json``, a byte-level BPE file with its ranks in
    ``<tokenizer>.tiktoken`` beside it: no tokens are added at the ends, and a special token's string in a text is one token.
    Null and empty texts have 0 tokens. All rows stay as they are, repeated ones too; a column that is called ``name`` already is replaced.
    ``frequent`` are strings to put into the broadcast table instead of the vocabulary's. Strings are told apart by 64-bit hashes.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast((length_table(folder, tokenizer, frequent), special_strings(folder, tokenizer)))

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(folder, tokenizer, *shared.value)
        for batch in batches:
            yield pa.array(counter.count(batch), type=pa.int64())

    return docs.withColumn(name, counted(F.col(text).cast("string")))
