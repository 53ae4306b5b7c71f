"""Harmonic packing of tokenised documents into training sequences.

A document first fills whole sequences. What remains of it falls, uncut, into a reciprocal-capacity class: class k
takes lengths from ``capacity / (k + 1)`` up to ``capacity / k``, and each of its bins gets exactly k documents. What is then
still free in a bin takes ids from a document longer than a sequence, which has to be cut anyway. Every worker
fills its bins on its own, without a shuffle. The bins that are open at the end share their documents out over whole sequences
and sequences of power-of-two lengths, which loaders take unpadded, so that no sequence has padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrow_text import text_slices
from crashlake.llm.byte_bpe import byte_bpe

#: Sequences that one task can number.
TASK_SEQUENCES = 1 << 40


#: Bins that wait for ids of a long document; with more of them, short documents are cut as well.
WAITING_BINS = 32


class HarmonicBins:
    """Bins of one worker; a piece is (key, start, tokens, document tokens)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.classes: dict[int, list[tuple]] = {}
        self.waiting: list[list[tuple]] = []
        self.rows: list[tuple] = []

    def add(self, key: object, ids: bytes) -> None:
        total, start = len(ids) // 4, 0

        def piece(size: int) -> tuple:
            return key, start, ids[4 * start : 4 * (start + size)], total

        while self.waiting and start < total and (total - start > self.capacity or len(self.waiting) > WAITING_BINS):
            size = min(total - start, self.capacity - _tokens(self.waiting[-1]))
            self._fill(self.waiting.pop(), piece(size))
            start += size
        while total - start >= self.capacity:
            self._fill([], piece(self.capacity))
            start += self.capacity
        if start < total:
            count = self.capacity // (total - start)
            members = self.classes.setdefault(count, [])
            if len(members) == count - 1:
                del self.classes[count]
                self._fill(members, piece(total - start))
            else:
                members.append(piece(total - start))

    def _fill(self, members: list[tuple], last: tuple) -> None:
        """Put the last document into a bin, which waits for more ids unless they fill it."""
        members.append(last)
        if _tokens(members) == self.capacity:
            self._close(members)
        else:
            self.waiting.append(members)

    def _close(self, members: list[tuple]) -> None:
        offset = 0
        for key, start, tokens, total in members:
            self.rows.append((key, start, len(tokens) // 4, tokens, total, self.sequence, offset))
            offset += len(tokens) // 4
        self.sequence += 1

    def finish(self) -> None:
        """Share the documents of all open bins out over sequences without padding."""
        left = [piece for members in [*self.waiting, *self.classes.values()] for piece in members][::-1]
        self.waiting, self.classes = [], {}
        tokens, size = _tokens(left), self.capacity
        while tokens:
            while size > tokens:
                size //= 2
            members, free = [], size
            while free:
                key, start, ids, total = left.pop()
                members.append((key, start, ids[: 4 * free], total))
                if len(ids) > 4 * free:
                    left.append((key, start + free, ids[4 * free :], total))
                free -= len(members[-1][2]) // 4
            self._close(members)
            tokens -= size

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def _tokens(members: list[tuple]) -> int:
    return sum(len(tokens) for _, _, tokens, _ in members) // 4


def pack_documents(
    docs: DataFrame, capacity: int = 1024, end_id: int = 0, tokenizer_dir: str | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise every whole text, put ``end_id`` behind it and pack the ids into sequences of ``capacity``.

    Returns a row per piece: the key, ``start`` (ids of its document before it), ``length``, ``tokens``
    (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. A null or
    empty text gives one piece with the end id alone; null and repeated keys are kept, each row being a document of
    its own. ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_bpe(folder)
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() * TASK_SEQUENCES)
        kind = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["key", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names)

        for batch in text_slices(batches, "text"):
            kind = batch.schema.field("key").type
            for key_value, content in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                bins.add(key_value, tokenizer.encode(content or "") + end)
            if bins.rows:
                yield batch_of(bins.take())
        bins.finish()
        if bins.rows:
            yield batch_of(bins.take())

    schema = f"key {key_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(packed, schema).withColumnRenamed("key", key)
