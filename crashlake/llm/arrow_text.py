"""Helpers for Arrow batches of texts inside Spark tasks: bounded slices, remembered units, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: UTF-8 bytes of text that a task works on at a time; a longer text comes alone.
SLICE_BYTES = 512 << 10
#: Size at which Spark closes a batch of rows for Python; its own default is eight times that.
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have the session send texts to Python in small batches, unless it has a limit of its own.

    An executor holds a batch in several copies for each task: in Spark, on its way, and in the Python worker.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold ``limit`` bytes at most (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_runs(texts: Iterable[str | None], limit: int = SLICE_BYTES // 2) -> Iterator[list[str]]:
    """Split texts into runs of ``limit`` characters at most (one text at least); null counts as empty."""
    run: list[str] = []
    size = 0
    for text in texts:
        text = "" if text is None else text
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class RememberedUnits(dict):
    """Results of a function of short strings; starts afresh when ``limit`` results are held.

    A Python worker runs one task at a time but lives on for others, so the instance in use empties the one used before.
    """

    in_use: RememberedUnits | None = None

    def __init__(self, function: Callable[[str], object], limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, unit: str):
        if RememberedUnits.in_use is not self:
            if RememberedUnits.in_use is not None:
                RememberedUnits.in_use.clear()
            RememberedUnits.in_use = self
        found = self.function(unit)
        if len(unit) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[unit] = found
        return found


def int_lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow list per array."""
    bounds = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=bounds[1:])
    flat = np.concatenate(values) if values else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat, type=kind))


_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, count: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below count."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(letters: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever in ``letters`` the span lies."""
    values = letters.astype(np.uint64)
    values += np.uint64(1)
    values *= _power_table(_BASE, len(letters))[: len(letters)]
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[stop] - sums[start]) * _power_table(_BASE_INVERSE, len(letters) + 1)[start])


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a run of texts: a 64-bit hash each, and where each text's words begin.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text i. Equal words have equal hashes in every
    process; with ``fold`` A-Z count as a-z. ``characters`` and ``symbols`` count per text the code points
    in words, and those in the given ASCII string.
    """

    def __init__(self, texts: pa.Array, fold: bool = False, symbols: str = ""):
        texts = pc.fill_null(texts, "")
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), dtype=np.uint8)
        self.texts = len(lengths)
        inside = ~_WHITE[data]
        starts_text = np.zeros(len(data) + 1, dtype=bool)
        starts_text[ends - lengths] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | starts_text[1:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | starts_text[1:-1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.bounds = np.concatenate([[0], np.searchsorted(start, ends, side="left")]).astype(np.int64)

        self.hashes = span_hashes(_LOWER[data] if fold else data, start, stop)

        if symbols:
            wanted = np.zeros(256, dtype=bool)
            wanted[list(symbols.encode("ascii"))] = True
            self.symbols = self._per_text(wanted[data], lengths, ends)
            self.characters = self._per_text(inside & ((data & 0xC0) != 0x80), lengths, ends)

    @staticmethod
    def _per_text(flags: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
        counts = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return counts[ends] - counts[ends - lengths]

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; past the end of a text the missing words count as none."""
        count = len(self.hashes)
        text_end = np.repeat(self.bounds[1:], np.diff(self.bounds))
        total = np.zeros(count, dtype=np.uint64)
        place = np.arange(count)
        for k in range(size):
            part = np.zeros(count, dtype=np.uint64)
            part[: max(count - k, 0)] = self.hashes[k:]
            part[place + k >= text_end] = 0
            total = mix(total + part + np.uint64(k + 1))
        return total
