"""Neighbours found by codes against an exhaustive search."""

import numpy as np

from fleetlake.llm.vector_search import Codes, nearest, rotation


def test_neighbours_equal_those_of_an_exhaustive_search(spark):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((3000, 48)).astype(np.float32)
    data[100:400] = data[100]
    data[500:600] = data[500] + 0.01 * rng.standard_normal((100, 48))
    rows = [(i * 5, data[i].tolist(), "x") for i in range(3000)]
    odd = [(1, None, ""), (2, [0.0] * 48, ""), (3, [float("nan")] * 48, ""), (4, [None] * 48, ""), (50000, [1.0, 2.0], ""),
           (6, [2.0, 4.0], ""), (None, [1.0] * 48, ""), (0, data[0].tolist(), ""), (8, [float("inf")] * 48, ""), (9, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string")
    unit = data.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = {}
    for r in nearest(table, block_rows=700, query_rows=40).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert found.pop(50000)[1][0] == 6
    hits = 0
    for i in range(0, 3000, 10):
        scores = unit @ unit[i]
        scores[i] = -2
        best = sorted(range(3000), key=lambda j: (-round(scores[j], 12), j))[:5]
        mine = [found[i * 5][k] for k in range(1, 6)]
        assert np.allclose([s for _, s in mine], [scores[v // 5] for v, _ in mine], atol=1e-12)
        hits += len({v // 5 for v, _ in mine} & set(best))
    assert len(found) == 300
    assert hits >= 0.99 * 5 * 300
    assert nearest(table.limit(0)).count() == 0


def test_errors_stay_within_bounds():
    rng = np.random.default_rng(1)
    data = rng.standard_normal((4000, 100))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    turned = data @ rotation(100)
    codes = Codes(turned)
    guess, rounding = codes.estimate(turned[0])
    off = np.abs(guess - data @ data[0])[1:]
    assert (off <= codes.error[1:] + rounding).mean() > 0.98
