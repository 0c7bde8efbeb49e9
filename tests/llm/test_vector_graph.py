"""Nearest neighbours against all distances, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factloom.llm.vector_graph import nearest

SCHEMA = "vec_id bigint, embedding array<float>, score string, vector string"


def takes_part(row):
    return row[0] is not None and row[1] and all(x is not None and math.isfinite(x) for x in row[1]) and any(row[1])


def by_all_distances(rows, query_id, k):
    rows = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v, *_ in filter(takes_part, rows)]
    query = dict(rows)[query_id]
    away = sorted((float(np.sqrt(((v - query) ** 2).sum())), i) for i, v in rows
                  if i != query_id and len(v) == len(query))
    return [(i, pytest.approx(d, abs=1e-12)) for d, i in away[:k]]


def answers(vectors, condition, k):
    found = {}
    for row in nearest(vectors, vectors.where(condition), k).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def test_few_rows_are_answered_exactly(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=5).tolist(), "x", "y") for i in range(60)]
    rows += [(i, rows[7][1], "x", "y") for i in range(100, 140)]  # copies
    rows += [(i, [1.0, 2.0], None, None) for i in range(200, 203)]  # another length
    rows += [(300, None, "x", "y"), (301, [], "x", "y"), (302, [0.0] * 5, "x", "y"), (303, [1.0, None, 1.0, 1.0, 1.0], "x", "y"),
             (304, [float("nan"), 1.0, 1.0, 1.0, 1.0], "x", "y"), (305, [float("-inf"), 1.0, 1.0, 1.0, 1.0], "x", "y"),
             (None, rows[0][1], "x", "y")]
    found = answers(spark.createDataFrame(rows, SCHEMA), F.lit(True), 4)
    assert found == {r[0]: by_all_distances(rows, r[0], 4) for r in rows if takes_part(r)}


def test_an_empty_table_and_a_single_row_have_no_neighbours(spark):
    assert answers(spark.createDataFrame([], SCHEMA), F.lit(True), 3) == {}
    assert answers(spark.createDataFrame([(1, [1.0], "x", "y")], SCHEMA), F.lit(True), 3) == {}


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(rng.normal(size=(12_000, 24)).astype(np.float32))]
    found = answers(spark.createDataFrame(rows, SCHEMA), "vec_id % 300 = 0", 10)
    assert len(found) == 40
    hits = sum(len({i for i, _ in by_all_distances(rows, q, 10)} & {i for i, _ in got}) for q, got in found.items())
    assert hits >= 0.9 * 400
