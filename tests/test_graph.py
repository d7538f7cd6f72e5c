"""Graph jobs against brute-force answers on a small made-up graph."""

import random

import numpy as np

from tidewater.plans.graph import pagerank, repo_components


def _edges(spark):
    rnd = random.Random(3)
    pairs = {(u, r) for u in range(40) for r in rnd.sample(range(100, 130), rnd.randint(1, 3))}
    pairs |= {(99, 200), (98, 200), (98, 201)}  # a separate cluster
    return sorted(pairs), spark.createDataFrame(sorted(pairs), "user_id long, repo_id long")


def test_components_match_union_find(spark):
    pairs, edges = _edges(spark)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_user = {}
    for u, r in pairs:
        by_user.setdefault(u, []).append(r)
    for repos in by_user.values():
        for r in repos[1:]:
            a, b = find(repos[0]), find(r)
            parent[max(a, b)] = min(a, b)
    repos = {r for _, r in pairs}
    want = {r: min(x for x in repos if find(x) == find(r)) for r in repos}
    got = {r["repo_id"]: r["component_id"] for r in repo_components(spark, edges).collect()}
    assert got == want
    sizes = {r["repo_id"]: r["component_size"] for r in repo_components(spark, edges).collect()}
    assert sizes[200] == 2 and sizes[201] == 2


def test_pagerank_matches_power_iteration(spark):
    pairs, edges = _edges(spark)
    users = sorted({u for u, _ in pairs})
    repos = sorted({r for _, r in pairs})
    index = {("u", u): i for i, u in enumerate(users)}
    index.update({("r", r): len(users) + i for i, r in enumerate(repos)})
    n = len(index)
    a = np.zeros((n, n))
    for u, r in pairs:
        a[index[("u", u)], index[("r", r)]] = a[index[("r", r)], index[("u", u)]] = 1
    deg = a.sum(axis=1)
    s = np.ones(n) / n
    for _ in range(3000):
        s = 0.15 / n + 0.85 * a.dot(s / deg)
    got = {r["repo_id"]: (r["score"], r["degree"]) for r in pagerank(spark, edges).collect()}
    for r in repos:
        want = s[index[("r", r)]]
        assert abs(got[r][0] - want) <= 1e-4 * want
        assert got[r][1] == deg[index[("r", r)]]
    assert abs(sum(v for v, _ in got.values()) + sum(s[:len(users)]) - 1) < 1e-6


def test_long_chain_is_one_component(spark):
    edges = spark.range(500).selectExpr("id AS user_id", "explode(array(id, id + 1)) AS repo_id")
    got = repo_components(spark, edges).collect()
    assert len(got) == 501 and {r["component_id"] for r in got} == {0} and got[0]["component_size"] == 501
