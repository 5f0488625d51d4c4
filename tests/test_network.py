from collections import deque

import numpy as np
import pandas as pd
import pytest

from portlake.plans import network

TOKENS = {"NaN", "NULL", "None"}


def _present(v):
    return v is not None and not (isinstance(v, float) and np.isnan(v)) and v != "" and v not in TOKENS


def _graph(tables):
    carga = pd.read_parquet(f"{tables}/carga.parquet")
    nodes = set()
    adj = {}
    for o, d in zip(carga["Origem"], carga["Destino"]):
        for v in (o, d):
            if _present(v):
                nodes.add(v)
        if _present(o) and _present(d) and o != d:
            adj.setdefault(o, set()).add(d)
            adj.setdefault(d, set()).add(o)
    return carga, nodes, adj


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_breadth_first_search(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, nodes, adj = _graph(tables)
    expected = {}
    for v in nodes:
        if v in expected:
            continue
        seen, queue = {v}, deque([v])
        while queue:
            u = queue.popleft()
            for w in adj.get(u, ()):
                if w not in seen:
                    seen.add(w)
                    queue.append(w)
        comp = min(seen)
        for u in seen:
            expected[u] = (comp, len(seen))
    got = {r[0]: (r[1], r[2]) for r in network.trade_route_components(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hops_match_breadth_first_search(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, nodes, adj = _graph(tables)
    start = sorted(nodes)[len(nodes) // 2]
    dist = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for w in adj.get(u, ()):
            if w not in dist:
                dist[w] = dist[u] + 1
                queue.append(w)
    got = {r[0]: r[1] for r in network.hops_from_port(spark, tables, start).collect()}
    assert got == dist
    assert network.hops_from_port(spark, tables, "not a place").count() == 0


def _weight(text):
    if text is None:
        return None
    kept = "".join(ch for ch in text if ch.isdigit() or ch in ".,").replace(",", ".")
    try:
        return float(kept)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rank_solves_the_walk_equation(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    carga, nodes, _ = _graph(tables)
    carga = carga.drop_duplicates()
    order = sorted(nodes)
    index = {v: i for i, v in enumerate(order)}
    n = len(order)
    weights = {}
    for o, d, w in zip(carga["Origem"], carga["Destino"], carga["VLPesoCargaBruta"]):
        if _present(o) and _present(d) and o != d:
            x = _weight(w)
            key = (o, d)
            weights.setdefault(key, None)
            if x is not None:
                weights[key] = (weights[key] or 0.0) + x
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (o, d), w in weights.items():
        if w is not None and w > 0:
            m[index[d], index[o]] += w
            out[index[o]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
        else:
            m[:, j] = 1.0 / n
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * m @ r
    got = {row[0]: row[1] for row in network.port_network_rank(spark, tables).collect()}
    assert set(got) == set(order)
    assert abs(sum(got.values()) - 1.0) < 1e-8
    for v in order:
        assert got[v] == pytest.approx(r[index[v]], rel=1e-6, abs=1e-9)


def test_ranks_that_do_not_settle_raise(spark):
    from portlake.operators import graph
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "code string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError, match="settled"):
        graph.pagerank(nodes, edges, max_rounds=1)
