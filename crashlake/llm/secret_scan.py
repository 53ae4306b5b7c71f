"""Secrets in texts: known shapes, and random strings found by how badly a tokenizer compresses them.

A vocabulary learnt from ordinary text packs words and identifiers into few tokens, while a random string
falls apart into one or two characters a token. Strings that look random but are public by nature (digests of
the usual lengths, UUIDs) are left out of that test.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlake.llm.byte_bpe import rank_encoding

#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Unbroken strings that the token test looks at, and their parts between slashes.
LEAST_LENGTH = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}={{0,2}}")
PART = re.compile(rf"[^/]{{{LEAST_LENGTH},}}")
#: Fewer letters are met in dates and numbered files.
LEAST_LETTERS = 4
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Hexadecimal lengths of MD5, SHA-1 and the SHA-2 family.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")


def looks_public(string: str) -> bool:
    """Digests and UUIDs: random by nature, but no secrets."""
    return bool(UUID.fullmatch(string)) or (len(string) in DIGEST_LENGTHS and HEX_DIGITS.issuperset(string))


class SecretFinder:
    def __init__(self, rank_file: str, characters_per_token: float):
        self.tokens = rank_encoding(rank_file)
        self.least = characters_per_token

    def is_random(self, string: str) -> bool:
        """Whether a string of mixed characters has few of them a token.

        Letters of one case alone are never random here: long words can't be told from them by their tokens.
        """
        letters = sum(map(str.isalpha, string))
        mixed = any(map(str.isdigit, string)) or any(map(str.isupper, string[1:])) and any(map(str.islower, string))
        if letters < LEAST_LETTERS or not mixed or looks_public(string):
            return False
        return len(string) < self.least * len(self.tokens.encode_ordinary(string))

    def random_spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Random strings as a whole or, in a path, its random parts."""
        for m in CANDIDATE.finditer(text):
            whole = m[0]
            if self.is_random(whole):
                yield m.span()
            elif "/" in whole and not looks_public(whole):
                yield from ((m.start() + part.start(), m.start() + part.end()) for part in PART.finditer(whole) if self.is_random(part[0]))

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, place of the kind in KINDS, end) in order; offsets count code points."""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        # Spans of several kinds may overlap: how far any of the first ones reaches tells whether a later one is free of them.
        found.sort()
        starts = [start for start, _, _ in found]
        reach = list(accumulate((end for _, _, end in found), max))
        for start, end in self.random_spans(text):
            before = bisect_left(starts, end)
            if not before or reach[before - 1] <= start:
                found.append((start, 3, end))
        return sorted(found)

    def masked(self, text: str, mask: str) -> str:
        parts, done = [], 0
        for start, _, end in self.spans(text):
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]])


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def find_secrets(text: Column, characters_per_token: float = 1.9, rank_file: str | None = None) -> Column:
    """Secrets of a column of whole texts: an array of (kind, start, end) by start and then kind.

    Offsets are in code points, ends exclusive. ``random`` spans are unbroken strings of 16 characters or more, or such parts of a
    path, with fewer than ``characters_per_token`` characters a token that no other kind overlaps. At 1.9 that is over 97 percent
    of random strings of letters in both cases or with digits, from 16 characters on. A null or empty text has an empty array.
    """
    rank_file = rank_file or default_ranks()

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def found(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder(rank_file, characters_per_token)
        for part in parts:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in finder.spans(t or "")] for t in part], dtype=object)

    # Marked so that the optimizer evaluates it once, not again for each filter on its result.
    return found.asNondeterministic()(text.cast("string"))


def mask_secrets(text: Column, mask: str = "[secret]", characters_per_token: float = 1.9, rank_file: str | None = None) -> Column:
    """A column of whole texts with each secret of :func:`find_secrets` replaced; overlapping ones as one, null stays null."""
    rank_file = rank_file or default_ranks()

    @F.pandas_udf("string")
    def cleaned(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder(rank_file, characters_per_token)
        for part in parts:
            yield pd.Series([None if t is None else finder.masked(t, mask) for t in part], dtype=object)

    # Marked so that the optimizer evaluates it once, not again for each filter on its result.
    return cleaned.asNondeterministic()(text.cast("string"))
