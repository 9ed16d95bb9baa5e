"""Operators on small hand-built tables, checked against brute force."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.functions import geodesic_km
from blotter.operators.flat_nearest import nearest_listed
from blotter.operators.joins import STRATEGIES, check_strategy, hinted_join
from blotter.operators.nearest import k_nearest_sites, nearest_sites, site_distances
from blotter.operators.quantiles import nearest_rank_percentiles
from blotter.operators.ranking import level_ranks, top_k
from blotter.operators.routes import nearest_starts
from blotter.operators.sites import choose_sites
from blotter.operators.versions import merge_history, merge_latest, upsert_by_key


def test_top_k_dense_keeps_ties_and_first_caps(spark):
    counts = spark.createDataFrame([(2020, m, n) for m, n in zip(range(1, 6), [5, 5, 4, 3, 2])],
                                   "year int, month int, incidents bigint")
    dense = top_k(counts, ["year"], [F.col("incidents").desc()], 3, ties="dense")
    assert sorted((r.month, r.rank) for r in dense.collect()) == [(1, 1), (2, 1), (3, 2), (4, 3)]
    first = top_k(counts, ["year"], [F.col("incidents").desc(), F.col("month").asc()], 3, ties="first")
    assert sorted(r.month for r in first.collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        top_k(counts, ["year"], [F.col("incidents").desc()], 3, ties="bogus")


def test_level_ranks_numeric_not_text(spark):
    levels = spark.createDataFrame([(20000,), (95000,), (110000,)], "m bigint")
    asc = {r.m: r.level_rank for r in level_ranks(levels, "m", True).collect()}
    desc = {r.m: r.level_rank for r in level_ranks(levels, "m", False).collect()}
    assert asc[20000] == 1 and desc[110000] == 1


def stations(spark, rows):
    return spark.createDataFrame(rows, "precinct int, division string, lat double, lon double")


def test_nearest_site_compares_numbers(spark):
    sites = stations(spark, [(1, "A", 0.0, 1.02), (2, "B", 0.0, 1.1)])
    pts = spark.createDataFrame([(1, 0.0, 1.0)], "dr_no bigint, lat double, lon double")
    got = nearest_sites(pts, sites).collect()
    assert [r.precinct for r in got] == [1]
    assert math.isclose(got[0].distance_km, 2.2264, rel_tol=1e-4)


def test_nearest_site_ties_and_first(spark):
    sites = stations(spark, [(2, "B", 0.0, 1.5), (1, "A", 0.0, 0.5)])
    pts = spark.createDataFrame([(1, 0.0, 1.0)], "dr_no bigint, lat double, lon double")
    assert sorted(r.precinct for r in nearest_sites(pts, sites).collect()) == [1, 2]
    assert [r.precinct for r in nearest_sites(pts, sites, ties="first").collect()] == [1]


def test_nearest_site_nulls_zero_points_and_copies(spark):
    sites = stations(spark, [(1, "A", 0.0, 0.5), (2, "B", 34.0, -118.0)])
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 1.0), (3, 34.0, -118.0), (3, 34.0, -118.0)],
                                "dr_no bigint, lat double, lon double")
    got = sorted((r.dr_no, r.precinct, r.distance_km) for r in nearest_sites(pts, sites).collect())
    assert [g[:2] for g in got] == [(1, 1), (3, 2), (3, 2)]
    assert got[1][2] == 0.0




def test_k_nearest_matches_sorted_all_pairs(spark):
    random.seed(7)
    site_rows = [(i, f"D{i}", 33.7 + random.random() * 0.6, -118.7 + random.random() * 0.6) for i in range(1, 22)]
    sites = stations(spark, site_rows)
    pts = spark.createDataFrame([(i, 33.7 + random.random() * 0.6, -118.7 + random.random() * 0.6) for i in range(200)]
                                + [(999, 34.0, -118.3), (999, 34.0, -118.3)], "dr_no bigint, lat double, lon double")
    pairs = site_distances(pts, sites).collect()
    by_point = {}
    for r in pairs:
        by_point.setdefault((r.dr_no, r.lat, r.lon), set()).add((r.distance_km, r.precinct))
    two = k_nearest_sites(pts, sites, 2).collect()
    assert len(pairs) == 202 * 21 and len(two) == 202 * 2
    for r in two:
        want = sorted(by_point[(r.dr_no, r.lat, r.lon)])[r.position - 1]
        assert (r.distance_km, r.precinct) == want


@pytest.mark.parametrize("strategy,node", [
    ("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"),
    ("shuffle_replicate_nl", "CartesianProduct"),
])
def test_hinted_join_applies_strategy(spark, strategy, node):
    left = spark.createDataFrame([(i, i % 5) for i in range(50)], "id int, k int")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k int, v string")
    out = hinted_join(left, right, "k", strategy=strategy)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert node in plan
    assert sorted(map(tuple, out.select("id", "v").collect())) == sorted(map(tuple, left.join(right, "k").select("id", "v").collect()))


def test_unknown_strategy_is_rejected():
    assert check_strategy(None) is None and check_strategy("none") is None
    assert set(STRATEGIES) == {"broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl"}
    with pytest.raises(ValueError):
        check_strategy("bogus")


def test_nearest_rank_percentiles_match_brute_force(spark):
    random.seed(3)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 10, "c": 997}[g]
        rows += [(g, round(random.random() * 30, 3)) for _ in range(n)]
    rows += [("c", 1.5)] * 400 + [("c", None)]  # a hot value and a null
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90}).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[(n * 90 + 99) // 100 - 1])


def report(dr_no, status, pub=None):
    return (dr_no, status, pub)


def test_merge_latest_replaces_adds_and_is_idempotent(spark):
    schema = "dr_no bigint, status string, published_at timestamp"
    t0 = dt.datetime(2021, 1, 1)
    target = spark.createDataFrame([(1, "IC", None), (2, "IC", None), (2, "IC", None)], schema)
    updates = spark.createDataFrame([(2, "AA", t0), (3, "IC", t0), (3, "IC", t0)], schema)
    once = merge_latest(target, updates)
    twice = merge_latest(once, updates)
    want = [(1, "IC"), (2, "AA"), (3, "IC")]
    assert sorted((r.dr_no, r.status) for r in once.collect()) == want
    assert sorted((r.dr_no, r.status) for r in twice.collect()) == want


def test_merge_latest_ignores_arrival_order(spark):
    schema = "dr_no bigint, status string, published_at timestamp"
    target = spark.createDataFrame([(1, "IC", None), (1, "IC", None)], schema)
    old = spark.createDataFrame([(1, "AO", dt.datetime(2021, 1, 1))], schema)
    new = spark.createDataFrame([(1, "AA", dt.datetime(2021, 2, 1))], schema)
    a = merge_latest(merge_latest(target, new), old).collect()
    b = merge_latest(merge_latest(target, old), new).collect()
    assert [r.status for r in a] == [r.status for r in b] == ["AA"]


def test_upsert_by_key(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "2")], "name string, value string")
    updates = spark.createDataFrame([("b", "3"), ("c", "4")], "name string, value string")
    once = upsert_by_key(target, updates, ["name"])
    assert sorted(map(tuple, once.collect())) == [("a", "1"), ("b", "3"), ("c", "4")]
    assert sorted(map(tuple, upsert_by_key(once, updates, ["name"]).collect())) == [("a", "1"), ("b", "3"), ("c", "4")]
    assert sorted(map(tuple, upsert_by_key(None, updates, ["name"]).collect())) == [("b", "3"), ("c", "4")]


def test_history_late_version_splits_interval(spark):
    schema = "dr_no bigint, status string, area string, valid_from timestamp"
    d = [dt.datetime(2021, 1, day) for day in (1, 10, 20)]
    first = spark.createDataFrame([(1, "IC", "01", d[0]), (1, "AA", "01", d[2])], schema)
    late = spark.createDataFrame([(1, "AO", "01", d[1]), (1, "AO", "01", d[1])], schema)
    h = merge_history(merge_history(None, first), late)
    again = merge_history(h, late)
    rows = sorted((r.valid_from, r.valid_to, r.is_current) for r in again.collect())
    assert rows == [(d[0], d[1], False), (d[1], d[2], False), (d[2], None, True)]
    other_order = merge_history(merge_history(None, late), first)
    assert sorted((r.valid_from, r.valid_to) for r in other_order.collect()) == [(a, b) for a, b, _ in rows]


def degrees_east(lon):
    """The same meridian as a longitude from -180 to 180."""
    return round((lon + 180) % 360 - 180, 4)


@pytest.mark.parametrize("west", [-118.7, 179.6])
@pytest.mark.parametrize("n_sites", [40, 600])
def test_nearest_search_matches_brute_force_for_few_and_many_sites(spark, n_sites, west):
    random.seed(11)
    site_rows = [(i, f"D{i}", round(33.7 + random.random() * 0.7, 4), degrees_east(west + random.random() * 0.7))
                 for i in range(n_sites)]
    site_rows.append((n_sites + 1, "NOWHERE", None, None))
    site_rows.append((n_sites, "TWIN", site_rows[0][2], site_rows[0][3]))  # a site sharing a place, for ties
    sites = stations(spark, site_rows)
    pt_rows = [(i, round(33.6 + random.random() * 0.9, 4), degrees_east(west - 0.1 + random.random() * 0.9)) for i in range(150)]
    pt_rows += [(1000, site_rows[0][2], site_rows[0][3])] * 3 + [(2000, 0.0, 0.0), (3000, None, 1.0)]
    pts = spark.createDataFrame(pt_rows, "dr_no bigint, lat double, lon double")
    every = site_distances(pts.where("lat is not null"), sites).select(
        "dr_no", "lat", "lon", F.col("precinct").alias("p"), F.col("distance_km").alias("d")).collect()
    brute = {}
    for r in every:
        brute.setdefault((r.dr_no, r.lat, r.lon), set()).add((r.d, r.p))
    got = nearest_sites(pts, sites).collect()
    per_point = {}
    for r in got:
        per_point.setdefault((r.dr_no, r.lat, r.lon), []).append((r.distance_km, r.precinct))
    assert set(per_point) == set(brute)
    for key, found in per_point.items():
        best = min(brute[key])[0]
        want = sorted(x for x in brute[key] if x[0] == best)
        copies = sum(1 for p in pt_rows if (p[0], p[1], p[2]) == key)
        assert sorted(found) == sorted(want * copies)
    assert len(per_point[(1000, site_rows[0][2], site_rows[0][3])]) == 2 * 3
    two = k_nearest_sites(pts, sites, 2).collect()
    for r in two:
        assert (r.distance_km, r.precinct) == sorted(brute[(r.dr_no, r.lat, r.lon)])[r.position - 1]


def test_weighted_percentiles_equal_expanded_rows(spark):
    random.seed(5)
    rows = [(g, round(random.random() * 10, 2), random.randint(1, 40)) for g in ("a", "b") for _ in range(60)]
    weighted = spark.createDataFrame(rows, "g string, v double, w int")
    expanded = spark.createDataFrame([(g, v) for g, v, w in rows for _ in range(w)], "g string, v double")
    spec = {"p50": 50, "p90": 90}
    a = sorted(map(tuple, nearest_rank_percentiles(weighted, ["g"], "v", spec, weight="w").collect()))
    b = sorted(map(tuple, nearest_rank_percentiles(expanded, ["g"], "v", spec).collect()))
    assert a == b


def test_nearest_listed_point_near_and_far(spark):
    rng = random.Random(8)
    listed = [(rng.randint(300_000, 300_400), rng.randint(-900_300, -900_000), f"{rng.randint(0, 30):05d}") for _ in range(200)]
    listed += [(-5, 7, "00001"), (5, 7, "00002"), (None, 3, "00000")]
    places = [(rng.randint(299_000, 301_000), rng.randint(-901_000, -899_000)) for _ in range(150)]
    places += [(0, 7), (0, 0), (-900_000, 1_800_000), (900_000, -1_800_000), (None, 1), listed[0][:2]]
    got = {(r.y, r.x): (r.gap, r.label) for r in nearest_listed(
        spark.createDataFrame(places, "y long, x long"), spark.createDataFrame(listed, "y long, x long, label string"), 11, 9).collect()}
    want = {(y, x): min((float(121 * (y - b) ** 2 + 81 * (x - a) ** 2), label) for b, a, label in listed if b is not None)
            for y, x in places if y is not None}
    assert got == want
    assert nearest_listed(spark.createDataFrame(places, "y long, x long"), spark.createDataFrame([], "y long, x long, label string"), 11, 9).isEmpty()


def test_drives_from_the_nearest_start(spark):
    """Against Dijkstra's search from all starts at once, on a made-up network with loops, parallel and one-way roads."""
    rng = random.Random(3)
    roads = [(rng.randrange(120), rng.randrange(120), rng.randint(1, 50)) for _ in range(260)] + [(200 + i, 201 + i, 1) for i in range(70)] + [(300, 301, 5)]
    starts = [(0, 7), (5, 2), (5, 3), (200, 9), (999, 1)]
    found, queue = {}, [(0, origin, node) for node, origin in starts]
    while queue:
        far, origin, node = heapq.heappop(queue)
        if node not in found:
            found[node] = (far, origin)
            for a, b, length in roads:
                if a == node:
                    heapq.heappush(queue, (far + length, origin, b))
    got = nearest_starts(spark.createDataFrame(roads, "start long, end long, length long"), spark.createDataFrame(starts, "node long, origin int"))
    assert {r.node: (r.far, r.origin) for r in got.collect()} == found


def test_sites_chosen_one_after_another(spark):
    rng = random.Random(12)
    points = [(34 + rng.random() / 5, -118 - rng.random() / 5, rng.randint(1, 4)) for _ in range(60)] + [(-60.0, 179.99, 2), (0.0, -118.0, 1)]
    sites = [(i, 34 + rng.random() / 5, -118 - rng.random() / 5) for i in range(25)] + [(25, -60.0, -179.99)]
    stations_at = stations(spark, [(1, "A", 34.05, -118.05), (2, "B", 34.1, -118.1)])
    here = spark.createDataFrame(points, "lat double, lon double, n long")
    there = spark.createDataFrame(sites, "site int, site_lat double, site_lon double")
    far = {(r.lat, r.lon, r.site): r.d for r in here.crossJoin(there).select("lat", "lon", "site", geodesic_km("lat", "lon", "site_lat", "site_lon").alias("d")).collect()}
    way = {(r.lat, r.lon): r.distance_km for r in nearest_sites(here, stations_at, ties="first").collect()}
    want = []
    for step in range(1, 5):
        saved = {s: sum(n * max(0, way[a, o] - far[a, o, s]) for a, o, n in points) for s, _, _ in sites}
        best = max(saved, key=saved.get)
        nearer = sum(n for a, o, n in points if far[a, o, best] < way[a, o])
        way = {(a, o): min(w, far[a, o, best]) for (a, o), w in way.items()}
        want.append((step, best, nearer, saved[best], sum(n * way[a, o] for a, o, n in points) / sum(n for _, _, n in points)))
    got = choose_sites(here, there, stations_at, 4, ["site"]).orderBy("step").collect()
    assert [(r.step, r.site, r.nearer) for r in got] == [w[:3] for w in want]
    assert all((r.saved_km, r.avg_km) == pytest.approx(w[3:], rel=1e-6) for r, w in zip(got, want))
    at_points = here.limit(1).selectExpr("0 as site", "lat as site_lat", "lon as site_lon")
    assert choose_sites(here.limit(1), at_points, stations_at, 4, ["site"]).count() == 1
