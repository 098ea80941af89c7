import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, x string, leaf int"


def brute_force(rows, every):
    rows = {r[0]: r for r in rows if r[1] is not None and r[2] and len(r[2]) == 8 and None not in r[2] and np.isfinite(r[2]).all()}
    ids = np.array(sorted(rows))
    label, x = np.array([rows[i][1] for i in ids]), np.floor(256 * np.array([rows[i][2] for i in ids], np.float32).astype(float)).astype(int)
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        score = x @ x[a]
        order = [j for j in np.lexsort((ids, -score)) if j != a]
        for p in [j for j in order if label[j] == label[a]][:5]:
            fits = [j for j in order if label[j] != label[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            found |= {(ids[a], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(fits[:3])}
    return found


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 40)  # several levels of nodes
    monkeypatch.setattr(negatives, "ROWS", 30)  # leaves in several blocks
    r = np.random.default_rng(2)
    x = r.standard_normal((12, 8))[r.integers(0, 12, 900)] + 0.4 * r.standard_normal((900, 8))
    x[300:600] = x[300]  # a third of all rows are equal
    rows = [(i, int(i % 5 if i % 11 else 0), v, "own", 1) for i, v in enumerate(x.tolist())]
    rows += [(900, None, x[0].tolist(), "", 0), (910, 1, None, "", 0), (920, 1, [float("nan")] * 8, "", 0), (930, 1, [None] * 8, "", 0), (940, 1, [1.0], "", 0), (950, 1, [0.0] * 8, "", 0), rows[0]]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert {tuple(g) for g in got.collect()} == brute_force(rows, 10) != set()


def test_subtrees_are_left_out():
    r = np.random.default_rng(1)
    x = 10 * r.standard_normal((20, 4))[r.integers(0, 20, 6000)] + 0.1 * r.standard_normal((6000, 4))
    nodes, leaves = negatives.planted(x, 10 * len(x))
    leaf = negatives.settled(nodes, x)
    away = np.linalg.norm(x - x[0], axis=1)
    _, seen = negatives.reached(nodes, x[:1], np.array([0.0]), np.array([0.5]))
    assert set(leaf[away <= 0.5]) <= set(seen) and len(seen) < leaves / 2


def test_tables_without_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert negatives.hard_negatives(spark.createDataFrame([(0, 1, [1.0, 2.0], "", 0), (50, 1, [1.0, 2.0], "", 0)], SCHEMA)).count() == 0
