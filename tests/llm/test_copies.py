"""Near copies, near vectors and repeated passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from burstmatch.llm import near_copies, near_vectors, passages


def _components(keys, linked) -> dict:
    """Smallest reachable key by plain search; ``linked(i, j)`` on positions."""
    root = list(range(len(keys)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(keys)):
        for j in range(i):
            if linked(i, j):
                root[find(i)] = find(j)
    names: dict = {}
    for i, key in enumerate(keys):
        names[find(i)] = min(key, names.get(find(i), key))
    return {i: names[find(i)] for i in range(len(keys))}


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _near_texts() -> list[str | None]:
    """Made-up families of copies with up to a tenth of their words changed."""
    rng = random.Random(4)
    out: list[str | None] = [None, "", " \n", "One two", "one  TWO", "one two three", "É x", "é x"]
    for family in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 12)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("block", [4000, 7])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_NODES", block)
    texts = _near_texts()
    keys = [3 * i % 1000 for i in range(len(texts))]
    keys[-1] = keys[20]  # one key with two texts
    docs = spark.createDataFrame([(k, t, "x") for k, t in zip(keys, texts)], "doc_id long, text string, node string")
    sets = [_shingles(t) for t in texts]

    def linked(i, j):
        return bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0

    component = _components(keys, linked)
    expected = sorted((k, len(s), component[i]) for i, (k, s) in enumerate(zip(keys, sets)))
    assert sorted(map(tuple, near_copies.near_copy_components(docs).collect())) == expected


def test_one_near_copy_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text, "x"), (5, text, "x"), (3, text + " more", "x"), (9, "alone", "x"), (3, "other text", "x"),
            (7, None, "x"), (None, "without key", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, body string")
    kept = near_copies.drop_near_copies(docs).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == [
        ("", 7), ("alone", 9), ("other text", 3), (text + " more", 3), ("without key", None)]
    assert near_copies.drop_near_copies(docs.limit(0)).collect() == []


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 24))
    points = np.concatenate((base, base[:40] + rng.normal(scale=0.1, size=(40, 24)), base[:5], base[:5] * 3,
                             base[0] + rng.normal(scale=0.2, size=(30, 24)))).astype(np.float32)
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    nothing = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(1000 + i, v, "x") for i, v in enumerate(nothing)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_components(vectors).collect()}
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    close = units @ units.T >= 0.9
    component = _components(list(range(len(points))), lambda i, j: close[i, j])
    assert got == {i: (int(close[i].sum()) - 1, component[i], component[i] == i) for i in range(len(points))} | {
        1000 + i: (0, 1000 + i, True) for i in range(len(nothing))}
    assert near_vectors.near_vector_components(vectors.limit(0)).collect() == []


def test_vectors_of_every_length_link_among_themselves(spark):
    rows = [(i, [1.0, 0.0, i / 100]) for i in range(5)] + [(10, [1.0, 0.0]), (11, [1.0, 0.0]), (12, [2.0, 0.1]),
                                                           (13, [0.0, 1.0]), (20, [3.0]), (21, [3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vector_components(vectors).collect()}
    assert got == {i: (4, 0) for i in range(5)} | {i: (2, 10) for i in (10, 11, 12)} | {
        13: (0, 13), 20: (1, 20), 21: (1, 20)}


def test_a_large_group_of_near_vectors_keeps_its_links(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=32)
    group = base + rng.normal(scale=0.27, size=(20_000, 32))
    points = np.concatenate((group, rng.normal(size=(20_000, 32))))
    table = pa.table({"vec_id": np.arange(len(points)), "embedding": pa.array(list(points), pa.list_(pa.float64()))})
    got = near_vectors.near_vector_components(spark.createDataFrame(table)).toArrow().sort_by("vec_id")
    units = points / np.linalg.norm(points, axis=1)[:, None]
    some = np.arange(0, len(group), 100)
    expected = (units[some] @ units.T >= 0.9).sum(1) - 1
    assert expected.mean() > 10_000
    assert got["n_links"].to_numpy()[some].sum() >= 0.99 * expected.sum()
    assert not got["component_id"].to_numpy()[some].any()


@pytest.mark.parametrize("shard", [20_000, 5])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(passages, "SHARD_STRETCHES", shard)
    rng = random.Random(8)
    shared = [[f"p{i}_{rng.randrange(40)}" for _ in range(n)] for i, n in enumerate((49, 50, 64, 130))]
    rows: list[tuple] = [(400, None, "x"), (401, "", "x"), (None, " ".join(shared[3]), "x")]
    for key in range(60):
        words = []
        for _ in range(rng.randrange(4)):
            words += [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(40))] + rng.choice(shared)
        rows.append((key * 7 % 61, rng.choice([" ", "\n", " \t"]).join(words), "x"))
    rows += [rows[-1], (rows[-1][0], rows[-2][1], "x"), (999, "same " * 120, "x"), (998, "same " * 60, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    first: dict[tuple, int] = {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    for (key, _, _), words in zip(rows, split):
        for i in range(len(words) - 49 if key is not None else 0):
            w = tuple(words[i:i + 50])
            first[w] = min(key, first.get(w, key))
    expected = []
    for (key, _, _), words in zip(rows, split):
        gone = {i + k for i in range(len(words) - 49) if key is not None and first[tuple(words[i:i + 50])] < key
                for k in range(50)}
        expected.append((str(key), len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    got = [(str(r.doc_id), r.n_words, r.n_words_removed, (r.text or "").split())
           for r in passages.remove_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert passages.remove_repeated_passages(docs.limit(0)).collect() == []


def test_lists_stay_apart_when_vectors_point_the_same_way():
    rng = np.random.default_rng(8)
    apart = rng.normal(size=(6000, 48)) / 48 ** 0.5
    apart[:, 0] += 1.65
    apart /= np.linalg.norm(apart, axis=1, keepdims=True)
    cosines = apart[:500] @ apart[500:1000].T
    assert cosines.mean() > 0.7 and (cosines >= 0.9).mean() < 0.001
    quantiser = near_vectors.Quantiser.fit(apart, 60, 0.9)
    assert np.bincount(quantiser.nearest_lists(apart, 1)[:, 0]).max() < 600
    # Near copies of one vector still share a list, however many centroids they draw.
    copies = apart[0] + rng.normal(size=(3000, 48)) * 0.035
    copies /= np.linalg.norm(copies, axis=1, keepdims=True)
    quantiser = near_vectors.Quantiser.fit(np.concatenate((apart[:3000], copies)), 60, 0.9)
    assert np.bincount(quantiser.nearest_lists(copies, 1)[:, 0]).max() > 2950
