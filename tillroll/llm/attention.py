"""A small causal self-attention model over subwords, trained in numpy.

It predicts the next symbol (a subword, or a group of rare ones) from up to ``WINDOW`` symbols before
it. The prediction has two steps, both made from the same attention state: first a group of symbols,
then the symbol within its group. Groups hold equal shares of the text, so that a prediction looks
at few symbols, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WINDOW, STRIDE, WIDTH = 32, 24, 24  # a window scores its last STRIDE places; the others are context
GROUPS, BLOCK = 48, 1 << 12  # how many groups; places predicted at once
_AGE = np.arange(WINDOW - STRIDE, WINDOW)[:, None] - np.arange(WINDOW)
_PAST, _AGE = (_AGE >= 0).astype(np.float32), np.maximum(_AGE, 0)
_SCALE = np.float32(WIDTH**-0.5)


def _exp(z: np.ndarray) -> np.ndarray:
    """Exponentials whose sums neither overflow nor vanish; overwrites z."""
    return np.exp(np.clip(z, -60, 60, out=z), out=z)


def _order(symbols: np.ndarray, n: int) -> np.ndarray:
    """Places of the symbols, all below n + 1, in ascending order; small types sort fastest."""
    return np.argsort(symbols.astype(np.min_scalar_type(n)), axis=None, kind="stable")


def _parts(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Views of one array, of the same names and shapes."""
    cuts = np.cumsum([v.size for v in like.values()])[:-1]
    return {k: part.reshape(v.shape) for (k, v), part in zip(like.items(), np.split(flat, cuts), strict=True)}


def _attention(query: np.ndarray, key: np.ndarray, age: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How much each scored place reads from each place of its window; age: a factor for every distance."""
    a = _exp(query @ np.ascontiguousarray(key.transpose(0, 2, 1)))
    a *= age[_AGE] * _PAST
    a *= seen.astype(np.float32)[:, None, :]
    a /= np.maximum(a @ np.ones(WINDOW, np.float32), np.float32(1e-30))[:, :, None]
    return a


def windows(symbols: np.ndarray, first: np.ndarray, end: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of all windows, and the place in ``symbols`` that each scored position predicts, -1 for none; first: where each text starts. Every text begins after an ``end``."""
    n = np.diff(first)
    count = -(-n // STRIDE)
    text = np.repeat(np.arange(len(n)), count)
    at = STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    target = at[:, None] + np.arange(STRIDE)
    source = at[:, None] + np.arange(STRIDE - WINDOW, STRIDE) - 1  # relative to the text
    inputs = symbols[np.clip(first[text][:, None] + source, 0, max(0, len(symbols) - 1))]
    inputs = np.where(source == -1, end, np.where((source < -1) | (source >= n[text][:, None]), pad, inputs))
    return inputs, np.where(target < n[text][:, None], first[text][:, None] + target, -1)


class Model(NamedTuple):
    """Parameters, with the running means of their gradients and squared gradients. Group g holds the symbols from cuts[g] to cuts[g + 1] - 1."""

    values: dict[str, np.ndarray]
    means: tuple[dict[str, np.ndarray], dict[str, np.ndarray]]
    steps: int
    cuts: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values.values()])

    def with_values(self, flat: np.ndarray) -> Model:
        return self._replace(values=_parts(flat.astype(np.float32), self.values))

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithms for the symbols in targets, one for each scored place; 0 where a target is -1."""
        p, got = self.values, np.zeros(targets.shape, np.float32)
        query, key, value = (p["embed"] @ p[k] for k in ("query", "key", "value"))
        query *= _SCALE
        age, pad = np.exp(p["age"]), len(p["symbol"])
        state = np.empty((*targets.shape, WIDTH), np.float32)
        for i in range(0, len(inputs), 128):
            x = inputs[i : i + 128]
            last = x[:, -STRIDE:]
            h = _attention(query.take(last, axis=0), key.take(x, axis=0), age, x != pad) @ value.take(x, axis=0)
            h += p["embed"].take(last, axis=0)
            state[i : i + 128] = h
        places = np.flatnonzero(targets.ravel() >= 0)
        places = places[_order(targets.ravel()[places], pad)]
        state = state.reshape(-1, WIDTH)
        for rows, kind, part, hit in _choices(self, targets.ravel()[places]):
            for i in range(rows.start, rows.stop, BLOCK):
                scored = places[i : min(i + BLOCK, rows.stop)]
                z = state.take(scored, axis=0) @ p[kind][part].T
                z += p[kind + "_bias"][part]
                own = z.ravel().take(np.arange(0, z.size, z.shape[1]) + hit[i - rows.start :][: len(z)])
                got.ravel()[scored] += own - np.log(_exp(z) @ np.ones(z.shape[1], np.float32))
        return got


def _choices(model: Model, y: np.ndarray) -> Iterator[tuple[slice, str, slice, np.ndarray]]:
    """The choices that lead to the symbols y, which ascend: rows that make one, its parameters, the part of them to choose from, and what is chosen."""
    cuts = model.cuts
    ends = np.searchsorted(y, cuts)
    yield slice(0, len(y)), "group", slice(None), np.repeat(np.arange(len(cuts) - 1), np.diff(ends))
    for g in np.flatnonzero((np.diff(cuts) > 1) & (np.diff(ends) > 0)).tolist():
        rows = slice(int(ends[g]), int(ends[g + 1]))
        yield rows, "symbol", slice(int(cuts[g]), int(cuts[g + 1])), y[rows] - cuts[g]


def begun(counts: np.ndarray) -> Model:
    """An untrained model for symbols that occur so often; their order makes the groups."""
    random, n = np.random.default_rng(5), len(counts)
    share = (counts + 1) / (counts + 1).sum()
    group = ((np.cumsum(share) - share / 2) * GROUPS).astype(np.int64)
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), n)
    shapes = {"embed": (n + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "group": (len(cuts) - 1, WIDTH), "symbol": (n, WIDTH)}
    values = {k: random.standard_normal(s) * 0.2 for k, s in shapes.items()}
    values |= {"age": np.zeros(WINDOW), "group_bias": np.log(np.add.reduceat(share, cuts[:-1])), "symbol_bias": np.log(share)}
    values = {k: v.astype(np.float32) for k, v in values.items()}
    return Model(values, tuple({k: np.zeros_like(v) for k, v in values.items()} for _ in range(2)), 0, cuts)


def trained(model: Model, inputs: np.ndarray, targets: np.ndarray, steps: int | None = None, batch: int = 128, rate: float = 0.01, slowing: bool = True) -> Model:
    """The model after more steps, by default so many that every window is learned from. inputs: windows of symbols, with their number for padding; targets: symbols, -1 for none; slowing: the second half of the steps gets ever smaller."""
    random, pad = np.random.default_rng(5 + model.steps), len(model.values["symbol"])
    values, mean, square = (np.concatenate([x.ravel() for x in part.values()]) for part in (model.values, *model.means))
    grads, change, ones = np.empty_like(values), np.empty_like(values), np.ones(max(pad, batch * STRIDE), np.float32)
    p, grad = _parts(values, model.values), _parts(grads, model.values)
    steps = (-(-len(inputs) // batch) if steps is None else steps) if len(inputs) else 0
    order = np.resize(random.permutation(len(inputs)), (steps, batch))  # no window comes again before all others did
    for step, rows in enumerate(order, 1):
        x, y = inputs[rows], targets[rows].ravel()
        e = p["embed"].take(x, axis=0)
        flat, weights = e.reshape(-1, WIDTH), np.concatenate([p["query"] * _SCALE, p["key"], p["value"]], axis=1)
        q, k, val = np.split((flat @ weights).reshape(batch, WINDOW, -1), 3, axis=2)
        q = q[:, -STRIDE:]
        a = _attention(q, k, np.exp(p["age"]), x != pad)
        h = a @ val
        h += e[:, -STRIDE:]
        scored = np.flatnonzero(y >= 0)
        scored = scored[_order(y[scored], pad)]
        h, one = h.reshape(-1, WIDTH).take(scored, axis=0), np.float32(1 / max(1, len(scored)))
        grads.fill(0)
        back = np.zeros_like(h)
        for rows, kind, part, hit in _choices(model, y[scored]):
            own, choice = h[rows], p[kind][part]
            d = own @ choice.T
            d += p[kind + "_bias"][part]
            d = _exp(d)
            d *= (one / (d @ ones[: d.shape[1]]))[:, None]
            d.ravel()[np.arange(0, d.size, d.shape[1]) + hit] -= one
            grad[kind][part] = d.T @ own
            grad[kind + "_bias"][part] = ones[: len(d)] @ d
            back[rows] += d @ choice
        dh = np.zeros((y.size, WIDTH), np.float32)
        dh[scored] = back
        dh = dh.reshape(batch, STRIDE, WIDTH)
        ds = dh @ np.ascontiguousarray(val.transpose(0, 2, 1))
        ds -= ((a * ds) @ ones[:WINDOW])[:, :, None]
        ds *= a
        d = np.zeros((batch, WINDOW, 3 * WIDTH), np.float32)
        d[:, -STRIDE:, :WIDTH], d[:, :, WIDTH : 2 * WIDTH], d[:, :, 2 * WIDTH :] = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        d = d.reshape(-1, 3 * WIDTH)
        de = (d @ weights.T).reshape(e.shape)
        de[:, -STRIDE:] += dh
        grad["query"][:], grad["key"][:], grad["value"][:] = np.split(flat.T @ d, 3, axis=1)
        grad["query"] *= _SCALE
        grad["age"][:] = np.bincount(_AGE.ravel(), ds.sum(axis=0).ravel(), WINDOW)
        place = _order(x, pad)
        found = x.ravel()[place]
        new = np.flatnonzero(np.diff(found, prepend=-1))
        grad["embed"][found[new]] = np.add.reduceat(de.reshape(-1, WIDTH).take(place, axis=0), new)
        done, pace = model.steps + step, min(1.0, 2 - 2 * step / steps) if slowing else 1.0
        mean += np.multiply(np.subtract(grads, mean, out=change), np.float32(0.1), out=change)
        grads *= grads
        square += np.multiply(np.subtract(grads, square, out=change), np.float32(0.01), out=change)
        np.sqrt(np.multiply(square, np.float32(1 / (1 - 0.99**done)), out=change), out=change)
        change += np.float32(1e-8)
        np.divide(mean, change, out=change)
        change *= np.float32(rate * pace / (1 - 0.9**done))
        values -= change
    return model._replace(values=p, means=(_parts(mean, p), _parts(square, p)), steps=model.steps + steps)
