"""The best inner products against comparing every pair of vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from blotter.llm import top_products as products
from blotter.llm.top_products import BEST_MATCH_REPORT_SQL, best_match_report, top_products
from tests.compare import assert_same_rows, duck

SCHEMA = "vec_id long, embedding array<float>, score double, rank int"


def plain_search(rows, is_query, k, scale):
    usable = [(i, np.floor(scale * np.array(v, np.float32).astype(float))) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for n, (query, a) in enumerate(usable):
        if query is not None and is_query(query):
            scores = [(-int(sum(x * y for x, y in zip(a, b))), math.inf if i is None else i, i) for m, (i, b) in enumerate(usable) if m != n]
            found += [(query, rank + 1, i, -less) for rank, (less, _, i) in enumerate(sorted(scores, key=lambda s: s[:2])[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize("query_values", [products.QUERY_VALUES, 40])
def test_odd_vectors_ties_and_copies(spark, monkeypatch, query_values):
    monkeypatch.setattr(products, "TILE", 16)
    rng = random.Random(7)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5]) for _ in range(4)]) for i in range(60)]
    rows += [(70 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(30)] + [(70, [0.5, 0.5, 0.5, 0.5]), (10, [0.0, 1.0, 0.0, 0.0])]
    rows += [(None, [0.5, 0.5, 0.5, 0.5]), (20, None), (30, [0.5, None, 0.5, 0.5]), (40, [math.nan] * 4), (50, [math.inf, 0.0, 0.0, 0.0]),
             (80, []), (90, [0.5]), (100, [0.5] * 9), (110, [9000.0] * 4)]
    table = spark.createDataFrame([(i, v, 0.5, 1) for i, v in rows], SCHEMA).repartition(11)
    got = top_products(table.where("vec_id % 10 = 0"), table, k=5, scale=256, query_values=query_values).collect()
    assert sorted(((r[0], r[1], r[2], int(r[3])) for r in got), key=str) == plain_search(rows, lambda i: i % 10 == 0, 5, 256)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0], 0.5, 1), (2, [2.0], 0.5, 1)], SCHEMA)
    assert [tuple(r) for r in top_products(table.where("vec_id = 1"), table).collect()] == [(1, 1, 2, 2.0)]
    assert top_products(table.where("vec_id = 3"), table).count() == 0
    assert top_products(table.limit(0), table.limit(0)).count() == 0


def test_report_agrees_with_its_sql(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/sf0.1"):
        assert_same_rows(best_match_report(spark, folder).collect(), duck(folder).execute(BEST_MATCH_REPORT_SQL).fetchall())
