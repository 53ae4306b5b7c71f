"""Delimited text with line breaks inside quoted values, read by many tasks per file.

Spark reads such files with one task each, as a line break may or may not end a record. Whether it does depends on the number
of quotes in front of it in the file. So the quotes of every split are counted first; their running sum tells which splits begin
inside a quoted value. Each task then puts the lines of its splits together to whole records. Records that cross into another
split are joined from their parts; where there are any, the files are read once more for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUOTE = '"'
RECORDS = "path string, start long, part int, record string"
#: Kinds of parts: a whole record, and the beginning, a middle or the end of one that crosses splits.
WHOLE, HEAD, MIDDLE, TAIL = range(4)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file and split; only a line feed ends one."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")


class Splits(NamedTuple):
    """Where quoted values cross the splits of a scan."""

    opened: set[tuple[str, int]]  # the splits that begin inside a quoted value
    size: int  # the size of all splits but each file's last; 0 if every file is one split
    crossed: bool  # whether any record crosses a split, or a file ends inside a value


def find_splits(lines: DataFrame) -> Splits:
    """Count the quotes of every split. One row a split is collected at most, and Spark's plan of the scan holds as many."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit(QUOTE), F.lit("")))
    splits = lines.groupBy("path", "start").agg(F.sum(quotes).alias("quotes"))
    until = Window.partitionBy("path").orderBy("start")
    after = splits.withColumn("after", F.sum("quotes").over(until) % 2 == 1)
    counted = after.withColumn("inside", F.lag("after", 1, False).over(until)).persist()
    size, crossed = counted.agg(F.min(F.when(F.col("start") > 0, F.col("start"))), F.bool_or("after")).first()
    opened = {(r.path, r.start) for r in counted.where("inside").select("path", "start").collect()} if crossed else set()
    counted.unpersist()
    return Splits(opened, size or 0, bool(crossed))


class SplitChangedError(RuntimeError):
    """The second pass over the files cut them differently from the first."""


def _records(batches: Iterator[pa.RecordBatch], opened: set[tuple[str, int]], size: int) -> Iterator[pa.RecordBatch]:
    """Records of the splits in the order of their lines, without each file's first one, the header."""
    split, waiting, kind, header = None, [], WHOLE, False
    rows: list[tuple] = []

    def finish() -> None:
        """A record still open at the end of its split goes on in the next one."""
        if waiting:
            rows.append((*split, HEAD if kind == WHOLE else MIDDLE, "\n".join(waiting)))

    for batch in batches:
        odd = pc.equal(pc.bit_wise_and(pc.count_substring(batch.column("value"), QUOTE), 1), 1).to_pylist()
        for path, start, line, breaks in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "value")), odd):
            if (path, start) != split:
                finish()
                if start and (not size or start % size):
                    raise SplitChangedError(f"{path} was split at {start}, not in steps of {size}")
                split, header = (path, start), start == 0
                waiting, kind = [], TAIL if split in opened else WHOLE
                within = kind == TAIL
            within ^= breaks
            waiting.append(line)
            if not within:
                if not header:
                    rows.append((*split, kind, "\n".join(waiting)))
                waiting, kind, header = [], WHOLE, False
        if rows:
            yield _batch(rows)
            rows = []
    finish()
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), kinds)], ["path", "start", "part", "record"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row (``path`` of its file, ``record`` as text) for every record but the headers of all files under ``path``.

    Line breaks are those of the file; a carriage return at the end of a record is dropped, and so are empty lines between records.
    Quotes must be doubled inside quoted values. A file that ends inside one gives its rest as a last record.
    """
    lines = _lines(spark, path)
    splits = find_splits(lines)
    found = lines.mapInArrow(lambda batches: _records(batches, splits.opened, splits.size), RECORDS)
    records = found.where(F.col("part") == WHOLE).select("path", "record")
    if splits.crossed:
        records = records.unionByName(_crossing_records(found.where(F.col("part") != WHOLE)))
    return records.select("path", F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


def _crossing_records(crossing: DataFrame) -> DataFrame:
    """Records put together from their parts, of which a split has two at most."""
    parts = Window.partitionBy("path").orderBy("start", F.when(F.col("part") == HEAD, 1).otherwise(0))
    numbered = crossing.withColumn("number", F.count_if(F.col("part") == HEAD).over(parts))
    joined = numbered.groupBy("path", "number").agg(F.array_sort(F.collect_list(F.struct("start", "part", "record"))).alias("parts"))
    return joined.select("path", F.array_join("parts.record", "\n").alias("record"))
