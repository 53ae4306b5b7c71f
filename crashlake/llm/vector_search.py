"""Approximate nearest neighbours with forests of hash prefixes (LSH forests).

Every vector gets one long hash string per tree: the signs of its products with random directions. A tree is
the sorted array of these strings. A query descends to the longest prefix that it shares with any string, then
climbs in all trees at once, one bit shorter at a time, until the strings below hold enough candidates, which are
scored exactly. Nearness is the inner product; vectors get one more component that evens out their lengths, so
that the largest product is also the smallest angle, which the hashes reflect.

The rows are dealt into blocks of bounded size, each with a forest of its own, and every query searches all
blocks; a query's best of all blocks are its result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
#: Candidates of all trees together that a query takes at least; a small block is thus looked at whole.
LEAST_CANDIDATES = 1_000


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _by_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by rising id; of rows that share an id the smallest vector counts."""
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
    return ids[order], vectors[order]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows, added up from the first component to the last."""
    total = np.zeros(len(left))
    for k in range(left.shape[1]):
        total += left[:, k] * right[:, k]
    return total


class PrefixForest:
    """Forest over the rows of a matrix."""

    def __init__(self, rows: np.ndarray, trees: int):
        self.rows = rows
        lengths = (rows**2).sum(axis=1)
        self.longest = lengths.max()
        evened = np.column_stack([rows, np.sqrt(self.longest - lengths)])
        self.directions = np.random.default_rng(7).standard_normal((trees, evened.shape[1], BITS))
        strings = [self._strings(evened, d) for d in self.directions]
        self.orders = [np.argsort(s, kind="stable") for s in strings]
        self.arrays = [s[order] for s, order in zip(strings, self.orders)]

    @staticmethod
    def _strings(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
        signs = (vectors @ directions > 0).astype(np.uint64)
        return signs @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))

    def _below(self, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the part of the sorted array that shares the first ``length`` bits."""
        rest = np.uint64(BITS - length)
        first = (strings >> rest) << rest
        after = first + (np.uint64(1) << rest)
        lower = np.array([np.searchsorted(a, f) for a, f in zip(self.arrays, first)])
        return lower, np.array([np.searchsorted(a, f) for a, f in zip(self.arrays, after)])

    def search(self, queries: np.ndarray, count: int, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs, each once: the ``count`` best rows of every tree's candidates.

        A query climbs until all trees together have ``enough`` candidates and one of them has ``count`` different ones.
        """
        evened = np.column_stack([queries, np.zeros(len(queries))])
        strings = np.array([self._strings(evened, d) for d in self.directions])
        lower = np.zeros(strings.shape, dtype=np.int64)
        upper = np.full(strings.shape, len(self.rows), dtype=np.int64)
        climbing = np.arange(len(queries))
        for length in range(BITS, 0, -1):
            low, high = self._below(strings[:, climbing], length)
            done = ((high - low).sum(axis=0) >= enough) & ((high - low).max(axis=0) >= count)
            lower[:, climbing[done]], upper[:, climbing[done]] = low[:, done], high[:, done]
            climbing = climbing[~done]
            if not len(climbing):
                break
        found = []
        for tree, order in enumerate(self.orders):
            sorted_rows = self.rows[order]
            spans, member = np.unique(lower[tree] * (len(order) + 1) + upper[tree], return_inverse=True)
            by_span = np.split(np.argsort(member, kind="stable"), np.cumsum(np.bincount(member))[:-1])
            for span, asking in zip(spans, by_span):
                low, high = divmod(int(span), len(order) + 1)
                for some in np.array_split(asking, math.ceil(len(asking) * (high - low) / 4e6) or 1):
                    if high - low > count:
                        scores = queries[some] @ sorted_rows[low:high].T
                        best = np.argpartition(scores, high - low - count, axis=1)[:, -count:]
                    else:
                        best = np.tile(np.arange(high - low), (len(some), 1))
                    found.append(np.repeat(some, best.shape[1]) * len(order) + order[low + best.ravel()])
        return np.divmod(np.unique(np.concatenate(found)), len(self.rows))


def nearest_in_block(queries: pa.Table, rows: pa.Table, k: int, trees: int, share: float) -> pa.Table:
    """Each query's ``k`` nearest rows of one block; of equal vectors the smallest ids stand for all."""
    if not queries.num_rows or not rows.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    query_ids, asked = _by_id(queries.column("id").to_numpy(), _matrix(queries).astype(np.float64))
    row_ids, vectors = _by_id(rows.column("id").to_numpy(), _matrix(rows).astype(np.float64) + 0.0)
    _, first, member = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
    copies = np.argsort(member, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(member))])

    forest = PrefixForest(vectors[first], trees)
    query, distinct = forest.search(asked, k + 1, max(LEAST_CANDIDATES, math.ceil(share * len(first))))
    score = np.concatenate([exact_products(asked[query[i : i + 500_000]], forest.rows[distinct[i : i + 500_000]]) for i in range(0, len(query), 500_000)])
    times = np.minimum(np.diff(starts)[distinct], k + 1)
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    ids = row_ids[copies[np.repeat(starts[distinct], times) + place]]
    query, score = np.repeat(query, times), np.repeat(score, times)
    other = ids != query_ids[query]
    query, ids, score = query[other], ids[other], score[other]
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = rank < k
    return pa.table({"query_id": query_ids[query[best]], "vec_id": ids[best], "score": score[best]})


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    trees: int = 24,
    share: float = 0.9,
    block_rows: int = 16_384,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other rows of every row where ``is_query`` holds: query_id, rank from 1, vec_id, score.

    Ties go to the smaller id; a query with fewer candidates gets them all. Null keys, and vectors that are null, empty or all
    zero or hold a null or non-finite component, take no part; rows that share a key count as one, the smallest vector; only vectors of equal length are compared. ``trees`` and
    ``share`` (candidates of all trees together, as a share of a block's different vectors, before a query stops climbing) set the
    recall. The defaults suit vectors without clusters, which need most rows looked at; clustered ones do with far less.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    valid = vectors.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False)))
    sized = valid.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    total = sized.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    row_blocks, query_blocks = (max(1, math.ceil(n / block_rows)) for n in total)

    def blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    queries = sized.where("asks").select("length", "id", "vector", blocks(row_blocks).alias("rows"), dealt(query_blocks).alias("queries"))
    rows = sized.select("length", "id", "vector", dealt(row_blocks).alias("rows"), blocks(query_blocks).alias("queries"))
    by = ["length", "rows", "queries"]

    def searched(asking: pa.Table, held: pa.Table) -> pa.Table:
        return nearest_in_block(asking, held, k, trees, share)

    near = queries.groupBy(*by).cogroup(rows.groupBy(*by)).applyInArrow(searched, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
