"""Backbone, evidence weights and communities against plain versions, on small made-up networks."""

import random
from collections import defaultdict

import numpy as np
import pytest

from edgeweave import schemas
from edgeweave.operators.communities import gene_communities, modularity
from edgeweave.operators.evidence import evidence_weights, network_backbone, positive_pairs


def edges(spark, rows):
    """Records from (file_name, gene_a, gene_b, weight, group)."""
    return spark.createDataFrame([(f, a, b, w, g, "n", "s", None) for f, a, b, w, g in rows], schemas.EDGE_RECORD)


def some_edges(seed, n=600, genes=40):
    pick = random.Random(seed)
    kinds = {"p1": "Pathway", "c1": "Coexpression", "c2": "Coexpression", "x1": "Physical", "g1": None}
    rows = []
    for _ in range(n):
        f = pick.choice(list(kinds))
        a, b = (f"G{min(pick.randrange(genes), pick.randrange(genes))}" for _ in range(2))
        rows.append((f, a, b, pick.choice([None, float("nan"), 0.0, -0.5, 1.0, pick.random() ** 6 * 50]), kinds[f]))
    return rows


def test_backbone_matches_its_definition_and_ignores_scale(spark):
    rows = some_edges(1) + [("c1", "Z1", "Z2", 5.0, "Coexpression")]
    weights = defaultdict(float)
    for _, a, b, w, _ in rows:
        if a != b and w is not None and np.isfinite(w):
            weights[min(a, b), max(a, b)] += w
    weights = {p: w for p, w in weights.items() if w > 0}
    own = defaultdict(list)
    for pair, w in weights.items():
        for gene in pair:
            own[gene].append(w)
    expected = {}
    for pair, w in weights.items():
        p = min(1.0 if len(own[g]) == 1 else (1 - w / sum(own[g])) ** (len(own[g]) - 1) for g in pair)
        if p < 0.05:
            expected[pair] = (w, p)
    for scale in (1.0, 2.0**-20):
        found = {(r.lo, r.hi): (r.total_weight / scale, r.significance) for r in network_backbone(edges(spark, [(f, a, b, None if w is None else w * scale, g) for f, a, b, w, g in rows])).collect()}
        assert found.keys() == expected.keys() and len(found) > 5
        assert all(found[p] == pytest.approx(expected[p]) for p in found)


def test_evidence_weights_equal_a_dense_solve(spark):
    rows = some_edges(2)
    catalog = spark.createDataFrame([("f", 2, g, "n", "s", None) for g in ("Pathway", "Coexpression", "Physical", "Unused", None)], schemas.CATALOG)
    files, kinds = defaultdict(set), ["Coexpression", "Physical"]
    for f, a, b, _, g in rows:
        if a != b:
            files[min(a, b), max(a, b), g].add(f)
    pairs = sorted({k[:2] for k in files if k[2] in kinds})
    x = np.array([[len(files.get((*p, g), ())) for g in kinds] for p in pairs], float)
    y = np.array([(*p, "Pathway") in files for p in pairs], float)
    # The intercept has no penalty.
    design = np.vstack([np.hstack([x, np.ones((len(x), 1))]), np.hstack([np.eye(2), np.zeros((2, 1))])])
    solved = np.linalg.lstsq(design, np.append(y, [0, 0]), rcond=None)[0]
    found = {r.network_group_name: (r.pairs, r.coefficient) for r in evidence_weights(edges(spark, rows), catalog).collect()}
    assert found == {"Unused": (0, 0.0), **{g: (int((x[:, i] > 0).sum()), pytest.approx(solved[i])) for i, g in enumerate(kinds)}}
    none = evidence_weights(edges(spark, []), catalog).collect()
    assert {(r.pairs, r.coefficient) for r in none} == {(0, 0.0)} and len(none) == 3


def plain_modularity(weights, community):
    total = 2 * sum(weights.values())
    inside, strength = defaultdict(float), defaultdict(float)
    for (a, b), w in weights.items():
        strength[community[a]] += w
        strength[community[b]] += w
        inside[community[a]] += 2 * w * (community[a] == community[b])
    return sum(inside[c] / total - (s / total) ** 2 for c, s in strength.items())


def test_planted_communities_are_found(spark):
    """Four groups of 15 genes, each gene with many links inside and one outside, and a hub with 30 partners of its own."""
    pick = random.Random(3)
    planted = {f"G{g}-{i:02d}": g for g in range(4) for i in range(15)}
    genes = sorted(planted)
    rows = [("f", a, b, 1.0, "k") for a in genes for b in genes if a < b and planted[a] == planted[b] and pick.random() < 0.6]
    rows += [("f", a, pick.choice([b for b in genes if planted[b] != planted[a]]), 1.0, "k") for a in genes]
    rows += [("f", "hub", f"leaf{i:02d}", 1.0, "k") for i in range(30)] + [("f", "hub", "G0-00", 1.0, "k")]
    records = edges(spark, rows)
    found = {r.gene: r for r in gene_communities(records).collect()}
    groups = defaultdict(set)
    for gene, r in found.items():
        groups[r.community].add(gene)
    expected = [{g for g in genes if planted[g] == k} for k in range(4)] + [{"hub"} | {f"leaf{i:02d}" for i in range(30)}]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))
    assert all(name == min(group) for name, group in groups.items())
    assert found["hub"].inside == pytest.approx(30 / 31) and found["leaf00"].inside == 1
    pairs = positive_pairs(records)
    weights = {(r.lo, r.hi): r.weight for r in pairs.collect()}
    labels = spark.createDataFrame([(g, r.community) for g, r in found.items()], "gene string, community string")
    assert modularity(pairs, labels) == pytest.approx(plain_modularity(weights, {g: r.community for g, r in found.items()}))
    assert gene_communities(edges(spark, [("f", "a", "a", 1.0, "k"), ("f", "a", "b", 0.0, "k")])).collect() == []


def test_evidence_weights_read_the_records_once(spark):
    rows = [("p.txt", "G1", "G2", "Pathway"), ("c.txt", "G1", "G2", "Coexpression"), ("c.txt", "G2", "G3", "Coexpression"), ("d.txt", "G3", "G2", "Predicted")]
    schema = "file_name string, gene_a string, gene_b string, network_group_name string"
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records = spark.createDataFrame(rows, schema)
    found = evidence_weights(records.mapInArrow(counted, schema), records)
    assert {r.network_group_name: r.pairs for r in found.collect()} == {"Coexpression": 2, "Predicted": 1}
    assert read.value == len(rows)
