"""Whitening and hard negatives against plain linear algebra and brute force, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.llm import queries
from crashlake.llm.hard_negatives import mine_hard_negatives
from crashlake.llm.vector_search import nearest_vectors
from crashlake.llm.whitening import leading_components, quantised, usable, whiten
from tests.conftest import data_dir


@pytest.mark.parametrize(("size", "rows"), [(5, 60), (64, 900), (200, 1500)])
def test_components_equal_a_full_decomposition(size, rows):
    data = np.random.default_rng(size).standard_normal((rows, size)) * np.linspace(1, 3, size)
    matrix = data.T @ data / rows
    values, vectors = leading_components(lambda block: matrix @ block, size, 16)
    want = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.allclose(values, want, rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * want[0]


def test_whitened_vectors_equal_plain_algebra(spark):
    rng = np.random.default_rng(2)
    data = rng.integers(-20, 20, (300, 6)) * np.array([1, 2, 3, 4, 5, 6])
    data = np.vstack([data, np.repeat(data[:1], 200, axis=0)])  # one vector holds two fifths of the rows
    rows = [(i, [int(c) for c in x], "other") for i, x in enumerate(data)] + [(None, [0] * 6, ""), (7, None, ""), (8, [], "")]
    got = whiten(spark.createDataFrame(rows, "vec_id long, x array<bigint>, count string"), components=4).collect()
    fitted = np.unique(np.vstack([data, np.zeros((1, 6), dtype=np.int64)]), axis=0)
    count, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / count
    values, vectors = np.linalg.eigh(centred.T @ centred / count)
    by_id = {r.vec_id: r for r in got}
    assert len(got) == len(data) + 1 and {r["count"] for r in got} == {count}
    whitened = np.array([by_id[i].whitened for i in range(len(data))])
    want = (data - sums / count) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(np.abs(whitened) - np.abs(want)).max() < 1e-10
    assert [by_id[i].deviation for i in range(len(data))] == ((count * data - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum()) and got[0].identity_error < 1e-10


def test_tables_without_variance(spark):
    schema = "vec_id long, x array<bigint>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).collect()
    assert [(r["count"], r.deviation, r.whitened) for r in same] == [(1, 0, []), (1, 0, [])]
    line = whiten(spark.createDataFrame([(1, [0, 1]), (2, [2, 1])], schema)).collect()
    assert [len(r.whitened) for r in line] == [1, 1]


def test_components_of_the_stored_vectors(spark):
    got = queries.whiten_vectors(spark, data_dir("sf0.001"))
    totals = got.groupBy("component").agg(F.avg("whitened").alias("mean"), F.var_pop("whitened").alias("variance"), F.min("explained").alias("share"))
    rows = totals.orderBy("component").collect()
    assert [r.component for r in rows] == list(range(1, 17))
    assert [r.share for r in rows] == sorted((r.share for r in rows), reverse=True)
    assert all(abs(r.mean) < 0.05 and abs(r.variance - 1) < 0.05 for r in rows)
    assert got.agg(F.max("identity_error")).first()[0] < 1e-10


def brute_force(rows, anchors, positives=5, negatives=10):
    """Hard negatives by scoring every row for every anchor."""
    found = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, x)), i, other) for i, other, x in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            close = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(close[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("spread", [3, 40])
def test_hard_negatives_against_all_pairs(spark, spread):
    rng = np.random.default_rng(spread)
    rows = [(i, int(rng.integers(0, 3)), [int(c) for c in rng.integers(-spread, spread, 6)]) for i in range(400)]
    rows += [(i, 1, rows[5][2]) for i in range(400, 600)]  # a third of the rows are copies of one vector
    rows[20] = (20, 0, [0] * 6)
    odd = [(None, 1, [1] * 6), (900, None, [1] * 6), (901, 1, None), (902, 1, []), rows[40], rows[41], (903, 1, [5, 5])]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, x array<bigint>").withColumn("rank", F.lit("a clashing name"))
    got = mine_hard_negatives(df, F.col("vec_id") % 20 == 0, block_rows=170, anchor_rows=13)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, set(range(0, 600, 20)))


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, x array<bigint>")
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0


def test_vectors_with_odd_components_are_not_usable(spark):
    vectors = [[1.0, 2.0], None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    df = spark.createDataFrame([(v,) for v in vectors], "v array<double>")
    assert [r[0] for r in df.select(usable("v")).collect()] == [True] + [False] * 5
    assert df.limit(1).select(quantised("v", 64, 100)).first()[0] == [164, 228]


@pytest.mark.parametrize("count", [2, 5, 15, 21, 40])
def test_small_tables_give_every_query_its_neighbours(spark, count):
    data = np.random.default_rng(count).standard_normal((count, 16))
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    df = spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<double>")  # the first query's row comes twice
    got = nearest_vectors(df, F.col("vec_id") < 2).orderBy("query_id", "rank").collect()
    scores = data[:2] @ data.T
    for query in range(2):
        others = [i for i in np.argsort(-scores[query]).tolist() if i != query]
        assert [r.vec_id for r in got if r.query_id == query] == others[:20]


def test_recall_on_the_stored_vectors(spark):
    folder = data_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    found = {(r.query_id, r.vec_id) for r in queries.search_vectors(spark, folder).collect()}
    wanted = set()
    for query in np.flatnonzero(ids % 20 == 0):
        nearest = [i for i in np.argsort(-(vectors @ vectors[query])) if i != query][:20]
        wanted |= {(int(ids[query]), int(ids[i])) for i in nearest}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)
