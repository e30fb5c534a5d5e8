"""k-means, neighbour search and conversation prefixes against plain versions."""

import hashlib
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import clustering, neighbours, prefix_trie


def plain_clusters(rows, clusters, rounds, dimensions, scale=256, seed=2):
    kept = [(i, np.floor(np.array(v, np.float32).astype(float) * scale).astype(int)) for i, v in rows if v is not None and len(v) == dimensions and None not in v and np.isfinite(v).all()]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in first]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [np.sum(members[k], axis=0) // len(members[k]) if members[k] else c for k, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


ODD_VECTORS = [(1001, None), (1002, []), (1003, [1.0] * 3), (1004, [1.0, None, 0.0, 1.0]), (1005, [float("nan")] * 4), (1006, [float("inf"), 0.0, 0.0, 0.0]), (1007, [0.0] * 4)]


@pytest.mark.parametrize("n", [0, 3, 300])
def test_clusters_equal_plain_k_means(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, (rng.integers(-3, 4, 4) + rng.normal(0, 0.2, 4)).tolist()) for i in range(n)]
    rows += rows[:1] and [(2000 + i, rows[0][1]) for i in range(40)] + ODD_VECTORS
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("cluster", F.lit("mine")).repartition(3)
    got, centroids = clustering.cluster_vectors(df, clusters=7, dimensions=4)
    want, plain = plain_clusters(rows, 7, 5, 4)
    assert sorted(map(tuple, got.collect())) == want
    assert [c.tolist() for c in centroids] == [c.tolist() for c in plain]


def test_bounds_never_change_a_cluster_and_spare_comparisons(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (2000, 8)) + 5000 * rng.integers(0, 5, (2000, 1))
    history, known, compared = [vectors[:6]], None, []
    real = clustering.squared_distances
    monkeypatch.setattr(clustering, "squared_distances", lambda v, c: compared.append(len(v)) or real(v, c))
    for _ in range(8):
        known = clustering.compare(vectors, known, history)
        assert (known["cluster"] == real(vectors, history[-1]).argmin(axis=1)).all()
        sums = [vectors[known["cluster"] == k] for k in range(6)]
        history.append(np.array([s.sum(axis=0) // len(s) if len(s) else history[-1][k] for k, s in enumerate(sums)]))
    assert sum(compared[1:]) < 0.5 * 7 * len(vectors)


def test_neighbours_are_exact_on_small_tables_and_found_in_large_ones(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 1, 16).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[40][1]) for i in range(3)] + [(4000, [100 * x for x in rows[60][1]])] + [(i + 4000, v) for i, v in ODD_VECTORS]
    for n, least in ((25, 1.0), (len(rows), 0.9)):
        some = rows[:n]
        df = spark.createDataFrame(some, "vec_id bigint, embedding array<float>").repartition(3)
        got = defaultdict(list)
        for query, rank, near, score in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20).collect():
            got[query].append((rank, near, score))
        good = {i: np.array(v, np.float32).astype(float) for i, v in some if v and None not in v and np.isfinite(v).all() and any(v)}
        found = total = 0
        assert set(got) == {i for i in good if i % 20 == 0}
        for query, near in got.items():
            alike = {i: float((v * good[query]).sum()) for i, v in good.items() if i != query and len(v) == len(good[query])}
            want = sorted(alike, key=lambda i: (-alike[i], i))[:20]
            near.sort()
            assert [r for r, _, _ in near] == list(range(1, len(want) + 1))
            assert all(score == alike[i] for _, i, score in near)
            assert near == [(r, i, s) for r, (_, i, s) in enumerate(sorted(near, key=lambda x: (-x[2], x[1])), 1)]
            found, total = found + len({i for _, i, _ in near} & set(want)), total + len(want)
        assert found >= least * total


def plain_nodes(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = turns.get(c - c % 5, [])[:h] + own[h:]
    members, ended, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, ts in sorted(rebuilt.items()):
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(c)
            if d:
                children[tuple(ts[: d - 1])].add(tuple(ts[:d]))
        ended[tuple(ts)].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]), sum(not children[n] for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(",".join(map(str, ended[node])).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations():
    """Chat turns made up for the tests."""
    rng = np.random.default_rng(5)
    say = lambda: ["hi", "hello thère", "", "what now?", "ok"][rng.integers(5)]
    rows = [(c, t, ["user", "assistant"][t % 2], say()) for c in range(60) if c not in (10, 33) for t in range(rng.integers(1, 12))]
    rows += [(c, t, "user", text) for c, (t, text) in product(range(100, 130), enumerate(["same", "start", "to all"]))]
    rows += [(200, None, None, None), (200, 1, "user", None), (200, 1, "user", None), (None, 1, "user", "lost"), (201, 5, "user", "x" * 9000)]
    return rows


@pytest.mark.parametrize("shared_above,shard_turns", [(1000, 20_000), (5, 40), (0, 40)])
def test_prefix_nodes_equal_a_plain_count(spark, shared_above, shard_turns):
    rows = made_up_conversations()
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("path", F.lit(1)).repartition(4)
    nodes = prefix_trie.prefix_nodes(prefix_trie.with_shared_openings(prefix_trie.numbered_turns(df)), shared_above, shard_turns)
    assert sorted(map(tuple, nodes.collect()), key=str) == plain_nodes(rows)


def test_prefix_nodes_without_conversations(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.with_starts(prefix_trie.numbered_turns(df))).collect() == []


def test_double_array_leads_to_each_child_only_from_its_parent():
    trie = prefix_trie.DoubleArray()
    trie.add_children(0, [1, 4, 9])
    nodes = {t: trie.base[0] + t for t in (1, 4, 9)}
    trie.add_children(nodes[4], [1, 2])
    trie.add_children(nodes[9], [9])
    found = {(n, t) for n, t in product([0, *nodes.values()], range(1, 10)) if trie.base[n] and trie.base[n] + t < len(trie.check) and trie.check[trie.base[n] + t] == n}
    assert found == {(0, 1), (0, 4), (0, 9), (nodes[4], 1), (nodes[4], 2), (nodes[9], 9)}
