from collections import defaultdict

import numpy as np
import pytest
import xxhash

from indicatorlake.llm.components import connected_components
from indicatorlake.llm.simhash import VantageTree, keep_one_of_each, link_fingerprints, near_links, simhash_components
from indicatorlake.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest member reachable over links of at most two bits, by comparing all pairs."""
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(prints))]


def test_components_equal_brute_force(docs, texts):
    own = [(i, t) for i, t in texts if t is None or len(t) < 100_000]
    prints = [plain_fingerprint(t) for _, t in own]
    members = defaultdict(list)
    for (i, _), root in zip(own, plain_groups(prints)):
        members[root].append(i)
    lowest = {root: min((i for i in ids if i is not None), default=None) for root, ids in members.items()}
    want = sorted(((i, f"{p:016x}", lowest[r]) for (i, _), p, r in zip(own, prints, plain_groups(prints))), key=str)
    got = simhash_components(docs.where("text is null or length(text) < 100000"))
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_partitions_lose_no_close_pair(spark, monkeypatch):
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 3_000, np.uint64)
    near = prints[:1_000] ^ (np.uint64(1) << rng.integers(0, 64, 1_000).astype(np.uint64)) ^ np.uint64(4)
    every = np.unique(np.concatenate([prints, near]))
    tree = VantageTree(every, 5, 2)
    parts = defaultdict(set)
    for leaf, value in zip(*tree.place(every)):
        parts[int(value)].add(int(leaf))
    assert tree.leaves > 8
    assert all(parts[int(a)] & parts[int(b)] for a, b in zip(prints[:1_000], near))

    monkeypatch.setattr(simhash, "PARTITION_TARGET", 200)
    table = spark.createDataFrame([(int(v),) for v in every.view(np.int64)], "fingerprint bigint")
    roots = {r["node"]: r["root"] for r in connected_components(link_fingerprints(table)).collect()}
    signed = lambda v: int(np.array([v], np.uint64).view(np.int64)[0])
    assert all(roots.get(signed(a), signed(a)) == roots.get(signed(b), signed(b)) for a, b in zip(prints[:1_000], near))


def test_dense_group_gives_one_link_each():
    close = np.unique(np.array([(1 << a) | (1 << b) for a in range(60) for b in range(60)], np.uint64))
    tails, heads = near_links(close, 2, small=64)
    assert set(tails) | {close.min()} == set(close)
    assert len(tails) < 60 * len(close)


@pytest.mark.parametrize("edges, want", [
    ([(i, i + 1) for i in range(40)], {i: 0 for i in range(1, 41)}),  # a long chain
    ([(0, i) for i in range(1, 30)] + [(50, 51), (51, 50), (7, 7)], {**{i: 0 for i in range(1, 30)}, 51: 50}),
    ([], {}),
])
def test_connected_components(spark, edges, want):
    table = spark.createDataFrame(edges, "a bigint, b bigint")
    assert {r["node"]: r["root"] for r in connected_components(table).collect()} == want


def test_one_document_of_each_group_stays(docs, no_docs):
    groups = {tuple(r)[0]: r["component_id"] for r in simhash_components(docs.where("doc_id is not null")).collect()}
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == sorted(set(groups.values()))
    assert left.where("doc_id is null").count() == 2
    assert keep_one_of_each(no_docs).count() == 0
    assert simhash_components(no_docs).count() == 0
