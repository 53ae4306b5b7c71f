"""SentencePiece BPE encoding and decoding of whole texts.

The encoder finds the ids without running the merges. For every prefix of a text BPE ends in exactly
one last token, so one pass fills a prefix table: an Aho-Corasick automaton names the vocabulary pieces
that end at each position, and the piece that is *compatible* with the last token of the prefix before
it is the one BPE would leave there. Two tokens are compatible when merging their joined characters
gives back the same two tokens. Walking the table backwards from the end recovers the ids.

No piece of the supported models has a space mark behind another character, so a text may be cut in
front of each run of spaces, and the ids of the cuts (words, mostly) are remembered per Python worker in
a bounded cache.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrow_text import RememberedUnits, int_lists, text_slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: A run of spaces with the characters behind it: no piece reaches over its start.
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def cut_at_spaces(text: str) -> list[str]:
    """The parts of a text that are encoded apart, each without the space mark in front of it."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return [unit[1:] for unit in UNIT.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


class PieceEncoder:
    """Encodes normalised text by the last token of each prefix."""

    def __init__(self, model_file: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = self.processor
        self.ids: dict[str, int] = {}
        for i in range(model.get_piece_size()):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[model.id_to_piece(i)] = i
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that reach over a space; its texts can't be cut at spaces")
        self.rank = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE over a short text: join the neighbours of the best score, the leftmost first."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.rank:
                    heapq.heappush(queue, (-self.rank[joined], left, joined))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, left, joined = heapq.heappop(queue)
            if parts[left] is None or after[left] >= len(parts) or parts[left] + parts[after[left]] != joined:
                continue
            gone = after[left]
            parts[left], parts[gone] = joined, None
            after[left] = after[gone]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part is not None]

    def compatible(self, left: str, right: str) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= 1_000_000:
                self.pairs.clear()
            found = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return found

    def last_tokens(self, text: str) -> list[str]:
        """The last token of every prefix of the text, from the empty prefix on."""
        last: list[str] = [""] * (len(text) + 1)
        pairs = self.pairs
        for end, piece in self.automaton.iter(text):
            end += 1
            if last[end]:
                continue
            start = end - len(piece)
            if start:
                previous = last[start]
                # A character without a piece of its own stands between tokens; nothing joins it.
                if not previous:
                    previous = last[start] = text[start - 1]
                fits = pairs.get((previous, piece))
                if fits is None:
                    fits = self.compatible(previous, piece)
                if not fits:
                    continue
            last[end] = piece
        return last

    def encode_unit(self, text: str) -> list[int]:
        """Ids of a text that is already normalised, read backwards from its last token."""
        last = self.last_tokens(text)
        found: list[int] = []
        end = len(text)
        while end:
            piece = last[end] or text[end - 1]
            known = self.ids.get(piece)
            if known is None:
                found.extend(self.bytes[b] for b in reversed(piece.encode()))
            else:
                found.append(known)
            end -= len(piece)
        return found[::-1]

    def encode(self, text: str, units: RememberedUnits) -> bytes:
        """Ids of a whole text as 32-bit integers; ``units`` remembers ids by what follows a first space."""
        return b"".join(map(units.__getitem__, cut_at_spaces(text)))


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> tuple[PieceEncoder, RememberedUnits]:
    encoder = PieceEncoder(model_file)
    return encoder, RememberedUnits(lambda unit: np.array(encoder.encode_unit(SPACE + unit), dtype=np.int32).tobytes())


def encode_texts(docs: DataFrame, model_file: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns the key, ``token_ids`` (no begin or end ids) and ``decoded``, a row for each input row, in
    any order of rows. A null text counts as empty and gives no ids and an empty string; null or repeated keys
    are kept as they are, and other columns of ``docs`` are ignored. Nothing is shuffled.
    """
    model_file = model_file or default_model()
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, units = _encoder(model_file)
        for batch in text_slices(batches, "text"):
            ids = [np.frombuffer(encoder.encode(t or "", units), dtype=np.int32) for t in batch.column("text").to_pylist()]
            decoded = pa.array([encoder.processor.decode(i.tolist()) if len(i) else "" for i in ids], type=pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("key"), int_lists(ids, pa.int32()), decoded], ["key", "token_ids", "decoded"])

    key_type = source.schema["key"].dataType.simpleString()
    found = source.mapInArrow(encoded, f"key {key_type}, token_ids array<int>, decoded string")
    return found.withColumnRenamed("key", key)
