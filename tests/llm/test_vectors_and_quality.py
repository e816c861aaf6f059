"""Clusters, codes and quality scores against brute-force versions and held-out rows, with odd rows."""

import hashlib
import random

import numpy as np
import pytest

from routeflow.llm import centroid_clusters, quality, queries, vector_codes
from routeflow.llm.whole_vectors import floor_mean

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, values int"


def vectors(n, width, seed=3):
    """Made-up vectors around a few centres, with ties and repeats, and their labels."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(7, width))[rng.integers(0, 7, n)] / 8 + rng.normal(size=(n, width)) / 20
    x[n // 2] = x[n // 3]
    return [(i * 3, v.tolist(), [1, 2, None][i % 3], "c", i) for i, v in enumerate(x)]


def odd_rows(width):
    """Rows without a usable vector."""
    bad = [None, [], [None] * width, [float("nan")] * width, [0.0] * (width - 1) + [float("inf")], [1.0] * (width - 1) + [None]]
    return [(-5 - i, v, 1, None, None) for i, v in enumerate(bad)]


def nearest(x, centres):
    squares = ((x[:, None] - centres) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


def moved(x, centres, rounds):
    for _ in range(rounds):
        own, _ = nearest(x, centres)
        centres = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(len(centres))])
    return centres


@pytest.mark.parametrize("block", [50, 1 << 18])
def test_clusters_equal_plain_rounds(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(centroid_clusters, "BLOCK_DISTANCES", block)
    rows = vectors(150, 64)
    spark.createDataFrame(rows + odd_rows(64) + [(-20, [1.0, 2.0], 1, "", 1)], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest())
    centres = moved(x, x[order[:40]], 5)
    own, distance = nearest(x, centres)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    expected = {
        (r[0], c, d, distance[own == c].sum(), distance.sum(), digest[c]) for r, c, d in zip(rows, own, distance)
    }
    found = queries.vector_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_clusters_of_few_repeated_and_large_vectors(spark):
    rows = [(None, [1.0, -1.0], 1, "", 1), (4, [1.0, -1.0], 1, "", 1), (4, [1.0, -1.0], 1, "", 1), (5, [1e300, -1e300], 1, "", 1)]
    found, centres = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=3, width=2)
    assert found.count() == 4 and found.where("distance <> 0").count() == 0 and centres.shape == (3, 2)
    found, centres = centroid_clusters.cluster_vectors(spark.createDataFrame(odd_rows(2), SCHEMA), width=2)
    assert found.count() == 0 and len(centres) == 0


@pytest.mark.parametrize("n", [60, 700])
def test_codes_equal_plain_rounds(spark, tmp_path, n):
    rows = vectors(n, 8)
    spark.createDataFrame(rows + odd_rows(8), SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(int)
    parts = [x[:, i : i + 2] for i in range(0, 8, 2)]
    books = [moved(p, p[:256], 4) for p in parts]
    found = [nearest(p, b) for p, b in zip(parts, books)]
    errors = sum(distance for _, distance in found)
    by_label = {label: sum(int(e) for r, e in zip(rows, errors) if r[2] == label) for label in (1, 2, None)}
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    expected = {
        r[0]: ("".join(f"{own[i]:02x}" for own, _ in found), errors[i], by_label[r[2]], digest) for i, r in enumerate(rows)
    }
    result = queries.compressed_vectors(spark, str(tmp_path))
    assert result.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r[0]: tuple(r[1:]) for r in result.collect()} == expected


def test_codes_of_unusable_repeated_and_large_vectors(spark):
    found, _ = vector_codes.compress_vectors(spark.createDataFrame(odd_rows(4), SCHEMA))
    assert found.count() == 0
    rows = [(i, [1e9, 0.0, -1e9, 1.0], None, "", 1) for i in (None, 1, 1, 2)]
    found, books = vector_codes.compress_vectors(spark.createDataFrame([*rows, (9, [1.0], 1, "", 1)], SCHEMA))
    assert [r.error for r in found.collect()] == [0] * 4 and books.shape == (4, 4, 1)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame(vectors(5, 6), SCHEMA))


def test_floor_of_means_is_exact(spark):
    rows = [(t, n) for t in (-7, -6, 0, 5, 6, -(3**38)) for n in (1, 3, 4)]
    found = spark.createDataFrame(rows, "total long, n long").select("total", "n", floor_mean("total", "n").alias("m"))
    assert all(r.m == r.total // r.n for r in found.collect())


def quality_rows(n, seed=4):
    """Made-up texts; those of label 0 repeat a word, shout, or put signs behind words."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(rng.randint(20, 90))]
        good = rng.random() < 0.7
        if not good:
            words = rng.choice([[words[0]] * 60, [w.upper() for w in words], [w + "%%" for w in words]])
        rows.append((i, " ".join(words), int(good), i % 5))
    return rows


def test_quality_is_learned_for_held_out_texts(spark):
    rows = quality_rows(700)
    odd = [(1000, None), (1001, ""), (1002, "  \n"), (1003, "word " * 300_000), (None, "a b"), (1004, "x" * 2_000_000), (1000, "again")]
    docs = spark.createDataFrame([(i, t, len(t), 0.5, "q") for i, t, _, _ in rows] + [(i, t, None, None, None) for i, t in odd], "doc_id long, text string, n_chars int, score double, quality string")
    labels = spark.createDataFrame([(i, q, None) for i, _, q, part in rows if part] + [(5000, 1, ""), (1002, None, "")], "doc_id long, quality int, text string")
    found = quality.score_quality(docs, labels, ("n_chars",)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    held_out = [(score[i] >= 0.3) == bool(q) for i, _, q, part in rows if part == 0]
    assert np.mean(held_out) >= 0.95


def test_quality_without_both_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    assert {round(r.score, 3) for r in quality.score_quality(docs, labels([(1, 1)])).collect()} == {1.0}
    assert {round(r.score, 3) for r in quality.score_quality(docs, labels([])).collect()} == {0.0}
    assert quality.score_quality(docs.where("doc_id > 5"), labels([(1, 1), (2, 0)])).count() == 0


def test_pair_terms_equal_all_pairs():
    model = quality.FactorisationMachine(quality.WORDS + 50, 0.5)
    rng = np.random.default_rng(1)
    model.weights, model.vectors = rng.normal(size=len(model.weights)), rng.normal(size=model.vectors.shape)
    names = np.array([5, 9, 70, quality.WORDS + 3, quality.WORDS + 40])
    x = np.array([3**-0.5] * 3 + [1, 1])
    pairs = sum(model.vectors[names[i]] @ model.vectors[names[j]] * x[i] * x[j] for i in range(5) for j in range(i))
    expected = 1 / (1 + np.exp(-np.clip(model.weights[names] @ x + pairs, -30, 30)))
    assert model.score(names, np.zeros(5, int), 1)[0] == pytest.approx(expected)
