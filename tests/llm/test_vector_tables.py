"""Whitening and compressed codes against plain numpy, with odd vectors, copies and empty tables."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from txnlake.llm import vector_codes, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, whole int, n string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Vectors with copies, a repeated row, two ids with one vector, and some that can't be used; columns with clashing names."""
    random = np.random.default_rng(3)
    vectors = (random.normal(0, 0.3, (700, 32)) * np.linspace(1, 2, 32)).astype(np.float32)
    vectors[300:420] = vectors[7]
    ids = np.append(np.arange(700), [5])
    vectors = np.vstack([vectors, vectors[5]])
    labels = [None if i % 7 == 0 else int(i % 5 > 0) + 10 * int(i % 50 == 1) for i in ids]
    rows = [(int(i), [float(x) for x in v], label, "x", 1, "y") for i, v, label in zip(ids, vectors, labels)]
    odd = [None, [], [float("nan")] * 32, [float("inf")] + [0.0] * 31, [None] + [0.0] * 31]
    rows += [(900 + i, v, 1, "x", 1, "y") for i, v in enumerate(odd)]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder, ids, np.floor(vectors.astype(float) * 256).astype(np.int64), labels


def test_whitened(spark, tables):
    folder, ids, whole, _ = tables
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (whole - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviation = {int(i): int(((n * x - sums) ** 2).sum()) for i, x in zip(ids, whole)}
    found = whitening.whitened_vectors(spark, folder).toPandas()
    assert len(found) == 4 * len(ids)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-12
    assert all(deviation[i] == d for i, d in zip(found.vec_id, found.deviation))
    for component in range(4):
        rows = found[found.component == component + 1].drop_duplicates("vec_id").set_index("vec_id").loc[ids]
        sign = np.sign(rows.whitened.iloc[0] * expected[0, component])
        assert np.abs(rows.whitened * sign - expected[:, component]).max() < 1e-10
        assert rows.explained.iloc[0] == pytest.approx(values[::-1][component] / values.sum(), rel=1e-12)


def test_whitened_without_variance(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id bigint, embedding array<float>")
    assert whitening.whitened(one).count() == 0
    line = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.25, 0.25]), (3, [0.0, 0.25])], "vec_id bigint, embedding array<float>")
    rows = whitening.whitened(line).orderBy("vec_id").collect()
    assert [r.component for r in rows] == [1, 1, 1] and rows[0].explained == pytest.approx(1)
    assert np.abs([r.whitened for r in rows]) == pytest.approx([1.5**0.5, 0, 1.5**0.5])


def expected_codes(ids, whole, parts=16, entries=64):
    cut = whole.reshape(len(whole), parts, -1)
    first = sorted(range(len(ids)), key=lambda i: ids[i])[:entries]
    codebooks = cut[first].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distances = ((cut[:, :, None, :] - codebooks[None]) ** 2).sum(axis=3)
        chosen = distances.argmin(axis=2)
        for part in range(0 if last else parts):
            for entry in range(entries):
                near = cut[chosen[:, part] == entry, part]
                if len(near):
                    codebooks[part, entry] = near.sum(axis=0) // len(near)
    return chosen, distances.min(axis=2).sum(axis=1), codebooks


def test_vector_codes(spark, tables):
    folder, ids, whole, labels = tables
    chosen, errors, codebooks = expected_codes(ids, whole)
    of_label = Counter()
    for label, error in zip(labels, errors):
        of_label[label] += int(error)
    digest = hashlib.sha256(",".join(str(x) for x in codebooks.ravel()).encode()).hexdigest()
    expected = Counter((int(i), "".join(f"{c:02x}" for c in code), int(e), of_label[label], digest) for i, code, e, label in zip(ids, chosen, errors, labels))
    assert Counter(map(tuple, vector_codes.vector_codes(spark, folder).collect())) == expected


def test_label_errors_without_frequent_labels(spark, monkeypatch):
    """Sums are the same whether a label is frequent or not."""
    monkeypatch.setattr(vector_codes, "FREQUENT", 0.4)
    coded = spark.createDataFrame([(1, 1, 5), (2, 1, 6), (3, None, 7), (4, None, 1), (5, 2, 2)], "vec_id bigint, label int, error bigint")
    rows = vector_codes.with_label_error(coded).collect()
    assert {(r.vec_id, r.label_error) for r in rows} == {(1, 11), (2, 11), (3, 8), (4, 8), (5, 2)}


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_vectors(spark, str(tmp_path)).count() == 0
    assert vector_codes.vector_codes(spark, str(tmp_path)).count() == 0
