"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that tiktoken's pattern engine can't step back through.
LONG_WHITE = re.compile(r"\s{5000}")


@lru_cache(maxsize=2)
def rank_encoding(rank_file: str) -> tiktoken.Encoding:
    """The tiktoken encoding of a rank file, without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class ByteBpe:
    """Ids of a ``tokenizers`` file, with its special tokens' strings read as ordinary text.

    ``rank_file`` holds the same vocabulary for tiktoken, which gives the same ids several times faster. It
    encodes every text but those with very long white space.
    """

    def __init__(self, tokenizer_file: str, rank_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.ranks = rank_encoding(rank_file)

    def ids(self, text: str) -> list[int]:
        if LONG_WHITE.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.ranks.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text."""
        return np.array(self.ids(text), dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def byte_bpe(folder: str, name: str = "byte_bpe_50k") -> ByteBpe:
    """One tokenizer per Python worker, from ``name.json`` and ``name.tiktoken`` in a folder."""
    return ByteBpe(os.path.join(folder, f"{name}.json"), os.path.join(folder, f"{name}.tiktoken"))
