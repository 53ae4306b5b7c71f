"""Hard negatives for contrastive training by Fagin's threshold algorithm.

An anchor's hard negatives are rows of other labels that are nearly as similar to it as one of its positives. A
block of rows is kept as one sorted list per dimension. An anchor reads all lists in step, from the end that its own
component's sign prefers, and scores each row when it first meets it. What it hasn't met can't score higher than
the threshold, the score of a row made of the values read last; once that falls strictly below the last place of every
window of scores, the block's best are known.

Every anchor meets every block, and the blocks' best together hold the best of all rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_DEPTH = 32


class SortedLists:
    """Rows with a sorted list per dimension; of rows with one score, those that come first rank higher."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rising = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32))

    def _accessed(self, anchor: np.ndarray, dims: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, float]:
        """The rows in places ``start`` to ``stop`` of the anchor's lists, and the threshold behind them."""
        count, upward = len(self.ids), anchor[dims] < 0
        falling = self.rising[dims[~upward], count - stop : count - start]
        rising = self.rising[dims[upward], start:stop]
        last = np.concatenate([falling[:, 0], rising[:, -1]])
        order = np.concatenate([dims[~upward], dims[upward]])
        return np.concatenate([falling.ravel(), rising.ravel()]), (self.vectors[last, order] * anchor[order]).sum()

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (lowest, highest score) the places and scores of its ``count`` best allowed rows, best first."""
        total = len(self.ids)
        dims = np.flatnonzero(anchor)
        dims = dims if len(dims) else np.arange(len(anchor))
        met = np.zeros(total, dtype=bool)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.vectors.dtype)
        start, stop = 0, min(FIRST_DEPTH, total)
        while start < total:
            rows, threshold = self._accessed(anchor, dims, start, stop)
            layer = np.zeros(total, dtype=bool)
            layer[rows] = True
            fresh = np.flatnonzero(layer & ~met & allowed)
            met |= layer
            found = np.concatenate([found, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ anchor])
            if all(self._settled(scores, threshold, low, high, count) for low, high in windows):
                break
            start, stop = stop, min(2 * stop, total)
        best = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            order = inside[np.lexsort((found[inside], -scores[inside]))[:count]]
            best.append((found[order], scores[order]))
        return best

    @staticmethod
    def _settled(scores: np.ndarray, threshold: float, low: int, high: int, count: int) -> bool:
        """Whether no row that hasn't been met can take one of the window's places."""
        if threshold < low:
            return True
        inside = scores[(scores >= low) & (scores <= high)]
        return len(inside) >= count and threshold < np.partition(inside, len(inside) - count)[len(inside) - count]


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block by rising id; of rows that share an id the smallest one counts."""
    vectors = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
    return ids[order], labels[order], vectors[order]


def _exact(*parts: np.ndarray) -> type:
    """A type in which all products of the vectors are exact whole numbers; that of floats is much faster."""
    bound = math.prod(max(int(part.max(initial=0)), -int(part.min(initial=0))) for part in parts) * parts[0].shape[1]
    if bound >= 1 << 63:
        raise OverflowError("scores do not fit into 64 bits")
    return np.float64 if bound < 1 << 53 else np.int64


def nearest_positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """Each anchor's ``count`` best other rows of its label in one block."""
    out: list[tuple] = []
    if anchors.num_rows and rows.num_rows:
        asking, own, queries = _rows(anchors)
        ids, labels, vectors = _rows(rows)
        kind = _exact(queries, vectors)
        for label in np.unique(own):
            same = labels == label
            lists = SortedLists(ids[same], labels[same], vectors[same].astype(kind))
            for anchor in np.flatnonzero(own == label):
                ((places, scores),) = lists.best(queries[anchor].astype(kind), lists.ids != asking[anchor], [(-math.inf, math.inf)], count)
                out += [(asking[anchor], lists.ids[p], int(s)) for p, s in zip(places, scores)]
    columns = zip(*out) if out else ([], [], [])
    return pa.table([pa.array(list(c), type=pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score"])


def nearest_negatives(anchors: pa.Table, rows: pa.Table, count: int, lowest: int, highest: int) -> pa.Table:
    """For each anchor and positive the ``count`` best rows of other labels in one block, within the positive's window."""
    out: list[tuple] = []
    if anchors.num_rows and rows.num_rows:
        asking, own, queries = _rows(anchors)
        positives = dict(zip(anchors.column("id").to_pylist(), anchors.column("positives").to_pylist()))
        ids, labels, vectors = _rows(rows)
        kind = _exact(queries, vectors)
        lists = SortedLists(ids, labels, vectors.astype(kind))
        for anchor, label, query in zip(asking.tolist(), own, queries):
            pairs = positives[anchor]
            scores = [p["positive_score"] for p in pairs]
            windows = [(-(-lowest * s // 100), highest * s // 100) for s in scores]
            for pair, (places, found) in zip(pairs, lists.best(query.astype(kind), labels != label, windows, count)):
                out += [(anchor, pair["positive_id"], pair["positive_score"], ids[p], int(s)) for p, s in zip(places, found)]
    columns = zip(*out) if out else ([],) * 5
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table([pa.array(list(c), type=pa.int64()) for c in columns], names=names)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "x",
    block_rows: int = 65_536,
    anchor_rows: int = 8_192,
) -> DataFrame:
    """For every row where ``is_anchor`` holds and each of its nearest ``positives`` (other rows of its label), the
    nearest ``negatives`` rows of other labels that score ``lowest`` to ``highest`` percent of the positive's score.

    ``vector`` holds whole numbers (``array<bigint>``); the score is the inner product with the anchor, ties go to the smaller key.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Where fewer rows qualify, all are
    returned; an anchor without positives, or a pair without negatives, has no row. Rows with a null key or label, or a null or
    empty vector, take no part, and only vectors of equal length are compared. Rows that share a key count as one, the smallest by label and vector.
    """
    spark = vectors.sparkSession
    valid = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0))
    rows = valid.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).alias("x"),
        F.size(vector).alias("length"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    # Large blocks spare repeated work; small tables still give every core a block.
    row_blocks = max(1, math.ceil(total / block_rows), min(2 * spark.sparkContext.defaultParallelism, total // 2_000))
    anchor_blocks = max(1, math.ceil(asking / anchor_rows))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    by = ["length", "rows", "anchors"]
    held = rows.drop("asks").withColumn("rows", dealt(row_blocks)).withColumn("anchors", all_of(anchor_blocks)).groupBy(*by)
    anchors = rows.where("asks").drop("asks").withColumn("anchors", dealt(anchor_blocks))

    def positives_in(asked: pa.Table, block: pa.Table) -> pa.Table:
        return nearest_positives(asked, block, positives)

    def negatives_in(asked: pa.Table, block: pa.Table) -> pa.Table:
        return nearest_negatives(asked, block, negatives, lowest, highest)

    near = anchors.withColumn("rows", all_of(row_blocks)).groupBy(*by).cogroup(held).applyInArrow(positives_in, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = near.withColumn("place", place).where(F.col("place") <= positives)
    chosen = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    # Columns of their own: the anchors come from the same table as the rows they meet again.
    own = [F.col(name).alias(name) for name in ("id", "label", "x", "length", "anchors", "positives")]
    windowed = anchors.join(chosen, "id").select(*own, all_of(row_blocks).alias("rows"))
    pairs = windowed.groupBy(*by).cogroup(held).applyInArrow(
        negatives_in, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = pairs.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
