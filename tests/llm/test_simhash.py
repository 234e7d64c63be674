import random

import numpy as np
import pytest
import xxhash

from lakemill.llm import simhash
from lakemill.llm.graph import components


def plain_fingerprint(text, k):
    words = (text or "").lower().split() if (text or "").isascii() else text.split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, reach):
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if bin(a ^ b).count("1") <= reach:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def near_points(rng, groups, members):
    points = set()
    for _ in range(groups):
        value = rng.getrandbits(64)
        for _ in range(members):
            value ^= 1 << rng.randrange(64)
            points.add(value)
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("leaf", [1, 8, 512])
def test_tree_finds_every_link(monkeypatch, leaf):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    points = near_points(random.Random(leaf), 12, 8)
    got, want = simhash.linked(points, 2), groups_of([int(p) for p in points], 2)
    assert [[i for i in range(len(want)) if got[i] == got[k]] for k in range(len(want))] == [[i for i in range(len(want)) if want[i] == want[k]] for k in range(len(want))]


@pytest.mark.parametrize("shard_size", [50_000, 20])
def test_groups_match_all_pairs(spark, shard_size):
    rng = random.Random(9)
    texts = [None, "", " ", "One two", "one TWO", "é a b c", "x " * 4000]
    for _ in range(12):
        words = rng.choices([f"w{i}" for i in range(50)], k=rng.randrange(30, 90))
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(None if i == 1 else i * 3 % 101, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, root string")
    got = simhash.group_near_duplicates(docs, 3, 6, shard_size=shard_size).collect()
    ids = [None if i == 1 else i * 3 % 101 for i in range(len(texts))]
    prints = [plain_fingerprint(t, 3) for t in texts]
    root = groups_of(prints, 6)
    want = {(ids[i], prints[i], min(ids[j] for j in range(len(texts)) if root[j] == root[i] and ids[j] is not None)) for i in range(len(texts))}
    assert len(got) == len(texts)
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got} == want


def test_the_planned_sample_is_bounded_and_names_may_clash(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SAMPLE", 200)
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdefghij", k=30)), "x") for i in range(3000)], "doc_id long, text string, component_id string")
    sizes, planned = [], simhash.plant
    monkeypatch.setattr(simhash, "plant", lambda sample, *rest: sizes.append(len(sample)) or planned(sample, *rest))
    got = simhash.group_near_duplicates(docs, shard_size=10)
    assert got.columns == ["doc_id", "fingerprint", "component_id"] and got.where("component_id <= doc_id").count() == 3000
    assert 0 < max(sizes) < 300


def test_empty_table(spark):
    assert simhash.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {200: 200, 201: 200}
