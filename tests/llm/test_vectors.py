"""Hard negatives and nearest neighbours against all pairs of small tables built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.hard_negatives import hard_negatives
from panelcast.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, distance string"


def table(count=900, dim=12, seed=2):
    """Random directions, groups of near copies, ties and rows that can't take part."""
    random = np.random.default_rng(seed)
    vectors = random.standard_normal((count, dim))
    vectors[::3] = vectors[0] + 0.01 * random.standard_normal((len(vectors[::3]), dim))
    vectors[50:60] = vectors[49]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.astype(np.float32).tolist(), i % 4, "", "") for i, v in enumerate(vectors)]
    odd = [None, [math.nan] * dim, [math.inf] + [0.0] * (dim - 1), [None] + [0.1] * (dim - 1)]
    rows += [(count + i, v, 1, "", "") for i, v in enumerate(odd)]
    return rows + [(count + 10, rows[0][1], None, "", ""), (None, rows[0][1], 1, "", ""), (count + 20, [0.5, -0.5], 2, "", "")]


def usable(rows, dim):
    kept = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.zeros((len(kept), dim))
    for i, r in enumerate(kept):
        vectors[i, : len(r[1])] = r[1]
    return kept, vectors


def plain_negatives(rows, dim, every):
    kept, vectors = usable([r for r in rows if r[2] is not None], dim)
    whole = np.floor(256 * vectors).astype(int)
    found = set()
    for a, anchor in enumerate(kept):
        if anchor[0] % every:
            continue
        scores = whole @ whole[a]
        order = sorted((i for i in range(len(kept)) if i != a), key=lambda i: (-scores[i], kept[i][0]))
        for p in [i for i in order if kept[i][2] == anchor[2]][:5]:
            fits = [i for i in order if kept[i][2] != anchor[2] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(anchor[0], kept[p][0], r, kept[i][0], scores[p], scores[i]) for r, i in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("values_at_once", [1 << 22, 200])
def test_negatives_equal_all_pairs(spark, values_at_once):
    rows = table()
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0, values_at_once=values_at_once)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, 12, 20)


def test_neighbours_equal_all_pairs(spark):
    rows = table()
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0, values_at_once=200).collect()
    kept, vectors = usable(rows, 12)
    hits = total = 0
    for a, query in enumerate(kept):
        if query[0] % 20 == 0:
            away = np.sqrt(np.square(vectors - vectors[a]).sum(axis=1))
            nearest = sorted((i for i in range(len(kept)) if i != a), key=lambda i: (away[i], kept[i][0]))[:10]
            mine = sorted((r["rank"], r.distance, r.id) for r in found if r.query_id == query[0])
            assert [r[0] for r in mine] == list(range(1, 11)) and mine == sorted(mine, key=lambda r: r[1:])
            distance = dict(zip((r[0] for r in kept), away, strict=True))
            assert all(d == pytest.approx(distance[i], abs=1e-12) for _, d, i in mine)
            hits += len({r[2] for r in mine} & {kept[i][0] for i in nearest})
            total += 10
    assert hits / total >= 0.95


def test_few_rows_and_none(spark):
    few = [(0, [1.0, 0.0], 1, "", ""), (0, [1.0, 0.0], 1, "", ""), (1, [0.0, 1.0], 1, "", ""), (2, [0.0, 0.0], 1, "", ""), (3, [1.0, 0.0], 2, "", "")]
    for rows in ([], few[:1], few):
        data = spark.createDataFrame(rows, SCHEMA)
        near = nearest_neighbours(data, F.col("vec_id") == 0).collect()
        negatives = hard_negatives(data, F.col("vec_id") == 0).collect()
        if rows is few:  # a repeated query is one query, and a zero vector takes no part in distances
            assert [(r["rank"], r.id, r.distance) for r in near] == [(1, 3, 0.0), (2, 1, math.sqrt(2))]
            assert negatives == []  # the other row of the label scores 0, and no other label's row does
        else:
            assert near == [] and negatives == []
