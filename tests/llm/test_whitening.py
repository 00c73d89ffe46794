"""Whitened vectors against numpy's own eigenvectors."""

import numpy as np
import pytest
from emojitally.llm.whitening import _exact_squares, whiten

SCHEMA = "vec_id long, embedding array<float>, n int"
COLUMNS = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def by_id(frame):
    found = {}
    for row in whiten(frame).collect():
        found.setdefault(row["vec_id"], {})[row["component"]] = row
    return found


def plain(x, count=8):
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1][:count], centred @ vectors[:, ::-1][:, :count] / np.sqrt(values[::-1][:count]), values.sum()


@pytest.mark.parametrize("spread", [1.0, 0.97, 0.6])
def test_equals_numpy(spark, spread):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 40)) * spread ** np.arange(40)).astype(np.float32)
    rows = [(i, [float(c) for c in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [None, 1.0], 1), (902, [float("nan")] * 40, 1), (903, [float("inf")] * 40, 1)]
    got = by_id(spark.createDataFrame(rows + odd, SCHEMA))
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    values, white, total = plain(x.astype(float))
    assert sorted(got) == list(range(400))
    for i, components in got.items():
        assert sorted(components) == list(range(1, 9))
        assert {r["deviation"] for r in components.values()} == {int(((400 * x[i] - x.sum(0)) ** 2).sum())}
        assert {r["n"] for r in components.values()} == {400}
        assert max(r["identity_error"] for r in components.values()) < 1e-9
    for c in range(8):
        ours = np.array([got[i][c + 1]["whitened"] for i in range(400)])
        sign = np.sign(ours @ white[:, c])
        assert np.allclose(ours * sign, white[:, c], atol=1e-8)
        assert got[0][c + 1]["explained"] == pytest.approx(values[c] / total, rel=1e-9)


def test_few_directions(spark):
    rows = [(1, [0.0, 0.0, 1.0], 1), (1, [1.0, 0.0, 1.0], 1), (None, [0.0, 0.0, 1.0], 1), (4, [1.0], 1)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()  # the last is short: 0 stands for what it lacks
    assert {r["component"] for r in got} == {1, 2} and len(got) == 8
    assert sum(r["explained"] for r in got if r["vec_id"] == 4) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [], 1)], [(1, [2.0, 3.0], 1), (2, [2.0, 3.0], 1)]])
def test_nothing_varies(spark, rows):
    frame = whiten(spark.createDataFrame(rows, SCHEMA))
    assert frame.columns == ["vec_id", *COLUMNS] and frame.count() == 0


def test_deviations_beyond_64_bits_are_null():
    assert _exact_squares(np.array([[3, 4], [2 ** 32, 0]])).to_pylist() == [25, None]
