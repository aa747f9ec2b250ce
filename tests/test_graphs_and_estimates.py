"""Queries without an SQL statement, checked against brute-force versions.

Each query runs over the whole smallest tables (dirty rows included) and over
a small made-up folder; the expected result is computed in plain Python from
the job's records collected to the test.
"""

import math
import os
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from edgeweave.operators import sketches
from edgeweave.queries import graphs, integration, updates
from edgeweave.queries.common import records_of
from tests.helpers import bag, small_folder


@pytest.fixture(scope="module", params=["tables", "made-up"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "tables":
        return os.path.join(data_dir, "sf0.001")
    return small_folder(spark, str(tmp_path_factory.mktemp("graph") / "tables"))


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [tuple(r) for r in records_of(spark, folder).collect()]


def finite(w):
    return w is not None and math.isfinite(w)


def components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, a, b, *_ in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for g in list(parent):
        groups[find(g)].append(g)
    return {g: min(members) for members in groups.values() for g in members}


def test_connected_components(spark, folder, rows):
    got = {r.gene: r.component for r in graphs.connected_components(spark, folder).collect()}
    assert got == components(rows)


def test_component_sizes(spark, folder, rows):
    label = components(rows)
    genes = Counter(label.values())
    edges = Counter(label[a] for _, a, *_ in rows)
    nets = defaultdict(set)
    for f, a, *_ in rows:
        nets[label[a]].add(f)
    want = {c: (genes[c], edges[c], len(nets[c])) for c in genes}
    got = {r.component: (r.genes, r.edges, r.networks) for r in graphs.component_sizes(spark, folder).collect()}
    assert got == want


def busiest(rows):
    counts = Counter(a for _, a, *_ in rows)
    return min(counts, key=lambda g: (-counts[g], g))


def test_hop_distances(spark, folder, rows):
    adj = defaultdict(set)
    for _, a, b, *_ in rows:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    source = busiest(rows)
    want = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    got = {r.gene: r.hops for r in graphs.hop_distances(spark, folder).collect()}
    assert got == want
    label = components(rows)
    assert set(got) == {g for g, c in label.items() if c == label[source]}


def test_weighted_pagerank(spark, folder, rows):
    weight = defaultdict(float)
    for _, a, b, w, *_ in rows:
        if a != b and finite(w):
            weight[(min(a, b), max(a, b))] += w
    nodes = sorted({g for p in weight for g in p})
    index = {g: i for i, g in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weight.items():
        m[index[a], index[b]] += w
        m[index[b], index[a]] += w
    out = m.sum(axis=1)
    # A node whose pairs total zero weight has no defined transition; none occur here.
    assert (out != 0).all()
    p = m / out[:, None]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (p.T @ r)
        if np.max(np.abs(nxt - r) / nxt) < 1e-12:
            r = nxt
            break
        r = nxt
    got = {x.gene: x.rank_score for x in graphs.weighted_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for g, i in index.items():
        assert got[g] == pytest.approx(r[i], rel=1e-4)


def test_approx_distinct_genes(spark, folder, rows):
    edges = Counter(f for f, *_ in rows)
    genes = defaultdict(set)
    for f, a, b, *_ in rows:
        genes[f].update((a, b))
    got = {r.file_name: (r.edges, r.genes_estimate) for r in updates.approx_distinct_genes(spark, folder).collect()}
    assert set(got) == set(edges)
    for f, (e, est) in got.items():
        assert e == edges[f]
        assert abs(est - len(genes[f])) <= 0.05 * len(genes[f])


def test_approx_weight_quantiles(spark, folder, rows):
    weights = defaultdict(list)
    for f, _, _, w, *_ in rows:
        if finite(w):
            weights[f].append(w)
    got = {r.file_name: r for r in updates.approx_weight_quantiles(spark, folder).collect()}
    assert set(got) == set(weights)
    for f, ws in weights.items():
        ws.sort()
        n = len(ws)
        assert got[f].n == n
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, got[f].p50), (0.9, got[f].p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, w in enumerate(ws) if w == value]
            assert ranks, (f, q, value)
            assert min(abs(k - exact) for k in ranks) <= slack


def test_approx_pair_count(spark, folder, rows):
    pairs = defaultdict(set)
    for _, a, b, w, group, *_ in rows:
        if a != b:
            pair = (min(a, b), max(a, b))
            pairs[("group", group)].add(pair)
            pairs[("all", None)].add(pair)
    got = {(r.scope, r.network_group_name): r.pairs_estimate for r in updates.approx_pair_count(spark, folder).collect()}
    assert set(got) == set(pairs)
    for k, est in got.items():
        assert abs(est - len(pairs[k])) <= 0.02 * len(pairs[k])


def test_edge_sample(spark, folder, rows):
    first = [tuple(r) for r in updates.edge_sample(spark, folder).collect()]
    again = [tuple(r) for r in updates.edge_sample(spark, folder).collect()]
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(first, key=key) == sorted(again, key=key)
    n = len(rows)
    assert abs(len(first) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 5
    norm = lambda r: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert not Counter(map(norm, first)) - Counter(map(norm, rows))


def test_equal_lines_are_sampled_independently(spark, scratch):
    """50 different lines with 2,000 copies each: about 1,000 of 100,000 are due."""
    lines = spark.range(100_000).selectExpr("'a.txt.gz' AS path", "concat('G', id % 50) AS gene_a", "'H' AS gene_b", "'1' AS weight")
    lines.repartition(3).write.parquet(f"{scratch}/lines")
    stored = spark.read.parquet(f"{scratch}/lines")
    found = sketches.sample_lines(stored.select("path", "gene_a", "weight"))
    assert abs(found.count() - 1000) <= 5 * 990**0.5 + 5
    assert found.select("gene_a").distinct().count() > 40
    assert bag(found.collect()) == bag(sketches.sample_lines(stored.select("path", "gene_a", "weight")).repartition(5).collect())



def test_documents_hold_every_record_in_order(spark, folder, rows):
    docs = integration.integrate_documents(spark, folder).collect()
    assert len(docs) == len({a for _, a, *_ in rows})
    flat = []
    for d in docs:
        keys = [(e.gene_b, e.file_name, (0, 0.0) if e.weight is None else (2, 0.0) if math.isnan(e.weight) else (1, e.weight)) for e in d.edges]
        assert keys == sorted(keys)
        flat += [(e.file_name, d.gene_a, e.gene_b, e.weight, e.network_group_name, e.network_name, e.source, e.pubmed_id) for e in d.edges]
    norm = lambda r: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert Counter(map(norm, flat)) == Counter(map(norm, rows))


def test_chunks_concatenate_to_documents(spark, folder, rows):
    chunks = integration.chunked_gene_documents(spark, folder).collect()
    per_gene = defaultdict(list)
    for c in chunks:
        assert 1 <= len(c.edges) <= 1000
        per_gene[c.gene_a].append(c)
    sizes = Counter(a for _, a, *_ in rows)
    assert set(per_gene) == set(sizes)
    for g, cs in per_gene.items():
        cs.sort(key=lambda c: c.chunk)
        assert [c.chunk for c in cs] == list(range(len(cs)))
        assert all(c.n_chunks == len(cs) for c in cs)
        assert sum(len(c.edges) for c in cs) == sizes[g]
        assert all(len(c.edges) == 1000 for c in cs[:-1])


def test_degree_distribution(spark, folder, rows):
    partners = defaultdict(set)
    for _, a, b, *_ in rows:
        partners[a]
        partners[b]
        if a != b:
            partners[a].add(b)
            partners[b].add(a)
    genes = Counter(len(p) for p in partners.values())
    total = sum(genes.values())
    expected = {
        d: (n, n / total, sum(m for e, m in genes.items() if e >= d)) for d, n in genes.items()
    }
    got = {r.partners: (r.genes, r.share, r.genes_at_least) for r in graphs.degree_distribution(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for d, (n, share, at_least) in expected.items():
        assert got[d][0] == n and got[d][2] == at_least
        assert math.isclose(got[d][1], share, rel_tol=1e-12)


def test_group_combined_network(spark, folder, rows):
    acc = defaultdict(lambda: [set(), 0, 0.0, -math.inf])
    for file_name, a, b, w, group, *_ in rows:
        if a == b or not finite(w):
            continue
        lo, hi = sorted([a, b], key=lambda s: s.encode("utf-8"))
        cell = acc[(group, lo, hi)]
        cell[0].add(file_name)
        cell[1] += 1
        cell[2] += w
        cell[3] = max(cell[3], w)
    got = {
        (r.network_group_name, r.lo, r.hi): (r.networks, r.edges, r.total_weight, r.max_weight)
        for r in graphs.group_combined_network(spark, folder).collect()
    }
    assert got.keys() == acc.keys()
    for key, (files, edges, total, top) in acc.items():
        assert got[key][0] == len(files) and got[key][1] == edges and got[key][3] == top
        assert math.isclose(got[key][2], total, rel_tol=1e-9, abs_tol=1e-12)
