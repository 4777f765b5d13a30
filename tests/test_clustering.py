"""Clustering jobs against direct implementations and their defining laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratingkit.operators import clustering
from ratingkit.plans import clustering as jobs


def naive_complete_linkage(ids, dist):
    """Textbook complete linkage over a dict {(a, b): d} with a < b; None is infinite."""
    members = {i: [i] for i in ids}
    merges = []
    step = 0
    while len(members) > 1:
        best = None
        names = sorted(members)
        for x in range(len(names)):
            for y in range(x + 1, len(names)):
                a, b = names[x], names[y]
                link = max(
                    math.inf if dist[(min(p, q), max(p, q))] is None else dist[(min(p, q), max(p, q))]
                    for p in members[a]
                    for q in members[b]
                )
                key = (link, a, b)
                if best is None or key < best:
                    best = key
        link, a, b = best
        step += 1
        members[a] = members[a] + members.pop(b)
        merges.append((step, a, b, link, len(members[a])))
    return merges


def naive_cut(ids, merges, groups):
    name = {i: i for i in ids}
    for step, a, b, _, _ in merges:
        if step > len(ids) - groups:
            break
        for i in ids:
            if name[i] == b:
                name[i] = a
    return name


def test_linkage_with_ties_and_missing_distances(spark):
    # Made-up distances: ties at 1.0 and one pair with no shared users.
    dist = {(1, 2): 1.0, (1, 3): 1.0, (2, 3): 2.0, (1, 4): None, (2, 4): 3.0, (3, 4): 1.0,
            (1, 5): 4.0, (2, 5): 4.0, (3, 5): 4.0, (4, 5): 0.5}
    rows = [(a, b, 0, d) for (a, b), d in dist.items()]
    df = spark.createDataFrame(rows, "a bigint, b bigint, n_common bigint, distance double")
    items = spark.createDataFrame([(i,) for i in range(1, 6)], "id bigint")
    merges, leaves = clustering.complete_linkage(df, "a", "b", items)
    got = [tuple(r) for r in merges.orderBy("step").collect()]
    assert got == naive_complete_linkage(list(range(1, 6)), dist)
    order = [r["id"] for r in clustering.leaf_order(leaves, "movie").orderBy("position").collect()]
    assert sorted(order) == [1, 2, 3, 4, 5]
    cut = {r["movie_id"]: r["cluster"] for r in clustering.cut_tree(merges, items, 2).collect()}
    assert cut == naive_cut(list(range(1, 6)), got, 2)


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_tree_and_cut_match_direct_linkage(spark, request, which):
    folder = request.getfixturevalue(which)
    dist = {(r["movie_a"], r["movie_b"]): r["distance"] for r in jobs.movie_distances(spark, folder).collect()}
    ids = sorted(r["movie_id"] for r in jobs.double_center(spark, folder).select("movie_id").distinct().collect())
    expected = naive_complete_linkage(ids, dist)
    got = [tuple(r) for r in jobs.hierarchical_clusters(spark, folder).orderBy("step").collect()]
    assert [g[:3] + g[4:] for g in got] == [e[:3] + e[4:] for e in expected]
    assert all(math.isclose(g[3], e[3], rel_tol=1e-9) or g[3] == e[3] for g, e in zip(got, expected))
    cut = {r["movie_id"]: r["cluster"] for r in jobs.cut_tree(spark, folder).collect()}
    assert cut == naive_cut(ids, expected, jobs.GROUPS)
    assert len(set(cut.values())) == min(jobs.GROUPS, len(ids))


@pytest.mark.parametrize("which", ["small_dir", "medium_dir"])
def test_kmeans_is_a_local_optimum(spark, request, which):
    folder = request.getfixturevalue(which)
    centered = jobs.double_center(spark, folder).collect()
    assign = {r["movie_id"]: r["cluster"] for r in jobs.kmeans_movies(spark, folder).collect()}
    users = sorted({r["user_id"] for r in centered})
    pos = {u: j for j, u in enumerate(users)}
    vec = {m: [0.0] * len(users) for m in assign}
    for r in centered:
        vec[r["movie_id"]][pos[r["user_id"]]] = r["value"]
    clusters = sorted(set(assign.values()))
    assert all(0 <= c < jobs.KMEANS_K for c in clusters)
    centre = {}
    for c in clusters:
        ms = [m for m in assign if assign[m] == c]
        assert ms
        centre[c] = [sum(vec[m][j] for m in ms) / len(ms) for j in range(len(users))]

    def d2(m, c):
        return sum((x - y) ** 2 for x, y in zip(vec[m], centre[c]))

    total = sum(d2(m, assign[m]) for m in assign)
    for m in assign:
        for c in clusters:
            assert d2(m, assign[m]) - d2(m, c) <= 1e-6 * max(total, 1e-12)


def test_cluster_members_and_report(spark, small_dir):
    members = jobs.cluster_members(spark, small_dir).collect()
    cut = jobs.cut_tree(spark, small_dir).collect()
    assert sum(r["n"] for r in members) == len(cut)
    for r in members:
        assert r["members"] == sorted(r["members"])
    report = jobs.item_clustering_report(spark, small_dir)
    assert report.count() == len(cut)


def test_heatmap_order_is_a_permutation(spark, small_dir):
    order = jobs.heatmap_order(spark, small_dir).collect()
    users = {r["user_id"] for r in jobs.high_variance_users(spark, small_dir).collect()}
    for axis, ids in (("user", users),):
        got = sorted((r["position"], r["id"]) for r in order if r["axis"] == axis)
        assert [p for p, _ in got] == list(range(1, len(ids) + 1))
        assert {i for _, i in got} == ids


def test_tiled_matrix_holds_every_cell(spark, small_dir):
    core = {(r["movie_id"], r["user_id"]): r["rating"] for r in jobs.popular_core(spark, small_dir).collect()}
    tiles = jobs.core_rating_matrix(spark, small_dir).collect()
    seen = {}
    for t in tiles:
        for u, v in zip(t["user_ids"], t["ratings"]):
            if v is not None:
                seen[(t["movie_id"], u)] = v
    assert seen == core
    assert jobs.core_rating_matrix(spark, small_dir).where(F.size("user_ids") > 1000).count() == 0


def test_cluster_genres_counts_each_movie_genre_once(spark, small_dir):
    cut = {r["movie_id"]: r["cluster"] for r in jobs.cut_tree(spark, small_dir).collect()}
    titles = {r["movie_id"]: r["genres"] for r in spark.read.parquet(f"{small_dir}/movies.parquet").collect()}
    expected = {}
    for m, c in cut.items():
        names = {g.strip().lower() for g in (titles.get(m) or "").split("|")} - {"", "(none)"}
        for g in names:
            expected[(c, g)] = expected.get((c, g), 0) + 1
    got = {(r["cluster"], r["genre"]): r["n_movies"] for r in jobs.cluster_genres(spark, small_dir).collect()}
    assert got == expected
