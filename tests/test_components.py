"""Connected components and duplicate groups against a union-find brute force."""

from __future__ import annotations

from retailsmith import jobs
from retailsmith.operators.components import connected_components
from tests.conftest import data_dir


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_long_chain_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (102, 101), (200, 200)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == union_find(edges)


def test_duplicate_groups_match_union_find(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        current = jobs.dim_customer_current(spark, folder).select("CustomerID", "Email", "Phone").collect()
        edges = []
        for attr in ("Email", "Phone"):
            first = {}
            for r in current:
                v = r[attr]
                if v is None:
                    continue
                if v in first:
                    edges.append((r.CustomerID, first[v]))
                else:
                    first[v] = r.CustomerID
        comp = union_find(edges)
        sizes = {}
        for c in comp.values():
            sizes[c] = sizes.get(c, 0) + 1
        want = {(n, c, sizes[c]) for n, c in comp.items() if sizes[c] >= 2}
        got = {(r.CustomerID, r.GroupID, r.GroupSize) for r in jobs.duplicate_customer_groups(spark, folder).collect()}
        assert got == want


def test_chain_that_converges_slowly_from_one_end(spark):
    chain = [1, *range(400, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    found = connected_components(edges).collect()
    assert len(found) == 400 and {r.component for r in found} == {1}
