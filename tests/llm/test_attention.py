import numpy as np

from tillroll.llm import attention as at


def log_softmax(z):
    return z - np.log(np.exp(z).sum())


def test_probabilities_equal_a_direct_evaluation():
    r = np.random.default_rng(1)
    n, end = 90, 89
    symbols, first = np.minimum(r.geometric(0.05, 150) - 1, end - 1), np.array([0, 3, 3, 115, 150])
    inputs, target = at.windows(symbols, first, end, n)
    own = np.where(target >= 0, symbols[target], -1)
    model = at.trained(at.begun(np.bincount(symbols, minlength=n)), inputs, own, 30)
    assert sorted(target[target >= 0]) == list(range(150))
    assert len(model.cuts) < n  # some groups hold several symbols
    got, p = model.log_probabilities(inputs, own), model.values
    for x, hits, scores in zip(inputs, own, got, strict=True):
        for k in np.flatnonzero(hits >= 0):
            last = at.WINDOW - at.STRIDE + k
            seen = [i for i in range(last + 1) if x[i] != n]
            query = p["embed"][x[last]] @ p["query"]
            weight = np.exp([query @ (p["embed"][x[i]] @ p["key"]) * at.WIDTH**-0.5 + p["age"][last - i] for i in seen])
            state = p["embed"][x[last]] + weight / weight.sum() @ (p["embed"][x[seen]] @ p["value"])
            group = np.searchsorted(model.cuts, hits[k], "right") - 1
            members = slice(model.cuts[group], model.cuts[group + 1])
            direct = log_softmax(p["group"] @ state + p["group_bias"])[group] + log_softmax(p["symbol"][members] @ state + p["symbol_bias"][members])[hits[k] - members.start]
            assert np.isclose(scores[k], direct, atol=1e-4)


def test_training_learns_what_follows_what():
    """A made-up sequence in which every symbol has one successor."""
    symbols, first = np.tile(np.arange(20), 60), np.array([0, 1200])
    inputs, target = at.windows(symbols, first, 20, 21)
    own = np.where(target >= 0, symbols[target], -1)
    model = at.trained(at.begun(np.bincount(symbols, minlength=21)), inputs, own, 200)
    assert model.log_probabilities(inputs, own).sum() / 1200 > -0.1


def test_every_window_is_learned_from():
    """A made-up text in which every window has a symbol of its own."""
    symbols, n = np.repeat(np.arange(300), at.STRIDE), 300
    inputs, target = at.windows(symbols, np.array([0, len(symbols)]), n, n + 1)
    start = at.begun(np.bincount(symbols, minlength=n + 1))
    after = at.trained(start, inputs, np.where(target >= 0, symbols[target], -1), slowing=False)
    assert after.steps == 3
    assert (after.values["embed"][:n] != start.values["embed"][:n]).any(axis=1).all()


def test_parameters_survive_flattening():
    model = at.begun(np.arange(5))
    again = model.with_values(model.flat())
    assert all((again.values[k] == v).all() for k, v in model.values.items())
