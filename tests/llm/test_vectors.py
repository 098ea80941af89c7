import numpy as np

from tillroll.llm import vectors


def test_links_match_all_pairs(spark):
    r = np.random.default_rng(4)
    x = r.standard_normal((300, 16))
    x[100:200] = x[:100] + 0.1 * r.standard_normal((100, 16))
    x[200:220] = x[0]
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, []), (305, [1.0, 2.0])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.95
    group = np.arange(300)
    for _ in range(10):
        group = np.where(link, group, 300).min(axis=1)
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=1.0).toPandas().set_index("vec_id").sort_index()
    assert got.n_links.tolist() == [*(link.sum(axis=1) - 1).tolist(), 0, 0, 0, 0, 0, 0]
    assert got.component_id.tolist() == [*group.tolist(), *range(300, 306)]
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
