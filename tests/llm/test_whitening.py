"""Whitened vectors against numpy on the whole table."""

import numpy as np

from watchmetrics.llm import whitening
from watchmetrics.llm.queries import whitened_vectors

COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_whitened_vectors_equal_numpy(spark, workdir):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(2500, 6)) @ draw.normal(size=(6, 6)) + 3).tolist()
    vectors += [vectors[0]] * 500  # made-up copies of one vector, and odd ones
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(9_000 + i, v) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{workdir}/embeddings.parquet")
    found = whitened_vectors(spark, workdir)
    assert found.columns == COLUMNS
    found = found.toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 3000 * 6 and found.identity_error.max() < 1e-9

    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (n * x - sums) / n @ directions[:, ::-1] / np.sqrt(values[::-1])
    got = found.whitened.to_numpy().reshape(-1, 6)
    assert np.allclose(got * np.sign((got * white).sum(0)), white, atol=1e-6)
    assert np.allclose(found.explained.to_numpy()[:6], values[::-1] / values.sum(), rtol=1e-8)
    assert (found.deviation.to_numpy()[::6] == ((n * x - sums) ** 2).sum(1)).all() and (found.n == n).all()


def test_no_variance_gives_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        vectors = spark.createDataFrame(rows, "id long, v array<double>")
        assert whitening.whiten(vectors, "id", "v").collect() == []
