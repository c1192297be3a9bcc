"""A small causal self-attention language model over subword ids, in numpy.

Ids are grouped into classes by the ids they follow and precede.  The model predicts the class
of the next id from one attention layer over the ids before it, on top of how often each class
follows the last id.  Within its class an id has a share that also depends on the last ids.
Probabilities of all ids add up to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from churnlake.llm.words import mix, places

STRIDE = 16  # ids scored per window; as many before them, at least, are context
WIDTH = 16
CLASSES = 192
WEIGHT = 10.0
LENGTH, BATCH = 2 * STRIDE, 64  # ids of a window and windows of a step, in training
_SCALE = np.float32(WIDTH ** -0.5)
_LAST = np.iinfo(np.uint64).max
_MASKED = np.float32(-1e9)
_GROUP = np.uint64(21)
SEQUENCE = np.uint64(1 << 20)  # set in keys of id sequences
FOUND = np.dtype([("key", "<u8"), ("count", "<i4"), ("total", "<i4")])
Weights = dict[str, np.ndarray]
Pairs = Callable[[np.ndarray, np.ndarray, tuple[int, int]], np.ndarray]


def with_ends(ids: np.ndarray, begin: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids with ``end`` after each text, the id before each of them, and where texts start."""
    start = np.append(0, np.cumsum(np.diff(begin) + 1))
    target = np.full(start[-1], end, np.int64)
    inner = np.ones(len(target), bool)
    inner[start[1:] - 1] = False
    target[inner] = ids
    return target, np.append(end, target)[:-1], start


def sequence_keys(target: np.ndarray, before: np.ndarray, start: np.ndarray, class_of: np.ndarray, end: int) -> np.ndarray:
    """Keys of each id with one and with two ids before it, as two rows.

    The upper bits are a hash of the ids before and the id's class, so the ids that compete for a
    class lie side by side; ``SEQUENCE`` is set, and the id follows.
    """
    earlier = np.append(end, before)[:-1]
    earlier[start[:-1]] = end
    one = (before << 20 | class_of[target]).astype(np.uint64)
    both = np.stack([one, one | (earlier + 1).astype(np.uint64) << np.uint64(40)])
    return mix(both) >> _GROUP << _GROUP | SEQUENCE | target.astype(np.uint64)


def with_totals(key: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``FOUND`` entries of sorted distinct keys; the total covers all ids of a class after the same ids."""
    out = np.zeros(len(key), FOUND)
    out["key"], out["count"] = key, count
    if len(key):
        group = key >> np.uint64(20)
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        out["total"] = np.repeat(np.add.reduceat(count, first), np.diff(np.append(first, len(key))))
    return out


def log_share(plain: np.ndarray, keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Log probability of ids within their classes, given the ids before them.

    ``plain`` is the share without context.  Each row of keys adds its counts to a prior of
    ``WEIGHT`` observations from the row before.  ``found`` is sorted by key.
    """
    share = plain
    table = np.concatenate([np.zeros(1, FOUND), found, np.zeros(1, FOUND)])
    table["key"][-1] = _LAST
    names = np.ascontiguousarray(table["key"])
    for key in keys:
        at = places(names, key)
        seen = np.where(names[at] == key, table["count"][at], 0)
        # An id never seen here still lies beside the others of its class.
        at -= names[at] >> np.uint64(20) != key >> np.uint64(20)
        whole = np.where(names[at] >> np.uint64(20) == key >> np.uint64(20), table["total"][at], 0)
        share = (seen + WEIGHT * share) / (whole + WEIGHT)
    return np.log(share)


@dataclass
class Attention:
    class_of: np.ndarray  # of each id
    plain: np.ndarray  # share of each id in its class
    end: int  # the id that stands before and after each text
    query: np.ndarray  # per class: already scaled
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray  # attention bias by distance
    out: np.ndarray
    after: np.ndarray  # log weight of the next class by the last id
    weights: Weights  # from which the five arrays of attention are made
    found: np.ndarray | None = None  # counts of id sequences, unless each call brings its own

    def score(self, ids: np.ndarray, begin: np.ndarray, found: np.ndarray | None = None, batch: int = 512) -> np.ndarray:
        """Natural log probability of each text, its end included; ``begin`` has one entry more than texts.

        Windows overlap by half: each id is scored in exactly one window and sees 16 to 31 ids
        before it (all, near the start).  Windows are computed together, masked at their edges.
        """
        size = np.diff(begin) + 1  # ids and the end
        target, before, start = with_ends(ids, begin, self.end)
        said, wanted = self.class_of[before], self.class_of[target]
        windows = -(-size // STRIDE)
        text = np.repeat(np.arange(len(size)), windows)
        at = start[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
        scores = np.zeros(len(target))
        lag = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)[None, :]
        bias = np.where(lag >= 0, self.distance[np.maximum(lag, 0)], _MASKED).astype(np.float32)
        for i in range(0, len(at), batch):
            first, low, high = at[i:i + batch], start[text[i:i + batch]], start[text[i:i + batch] + 1]
            place = first[:, None] + np.arange(-STRIDE, STRIDE)
            seen = said[np.clip(place, 0, len(said) - 1)]
            own = seen[:, STRIDE:]
            weight = self.query[own] @ self.key[seen].transpose(0, 2, 1)
            weight += bias
            weight += np.where(place < low[:, None], _MASKED, np.float32(0))[:, None, :]
            np.exp(weight, out=weight)
            context = (weight @ self.value[seen]) / weight.sum(2, keepdims=True)
            use = place[:, STRIDE:] < high[:, None]
            logits = context[use] @ self.out
            where = place[:, STRIDE:][use]
            logits += self.after[before[where]]
            chosen = logits[np.arange(len(where)), wanted[where]]
            np.exp(logits, out=logits)
            scores[where] = chosen - np.log(logits.sum(1))
        keys = sequence_keys(target, before, start, self.class_of, self.end)
        scores += log_share(self.plain[target], keys, self.found if found is None else found)
        return np.add.reduceat(scores, start[:-1]) if len(size) else np.zeros(0)


def _classes(count: np.ndarray, pairs: Pairs, classes: int, rng: np.random.Generator) -> np.ndarray:
    """Group ids by k-means over their neighbours; the last class holds ids hardly seen."""
    vocabulary = len(count)
    known = np.flatnonzero(count > 2)
    known = known[np.argsort(-count[known], kind="stable")]
    column = np.full(vocabulary, 255)
    column[known[:255]] = np.arange(min(255, len(known)))
    each = np.arange(vocabulary)
    points = np.empty((len(known), 512), np.float32)  # worked on in place: it is the largest array here
    points[:, :256] = pairs(column, each, (256, vocabulary)).T[known]
    points[:, 256:] = pairs(each, column, (vocabulary, 256))[known]
    points /= np.maximum(points.sum(1, keepdims=True), 1)
    np.sqrt(points, out=points)
    out = np.full(vocabulary, classes - 1)
    alone = min(classes // 3, len(known))  # the most frequent ids have a class each
    out[known[:alone]] = np.arange(alone)
    rest, free = points[alone:], classes - 1 - alone
    if len(rest):
        weight = np.sqrt(count[known[alone:]])
        centres = rest[rng.choice(len(rest), free, p=weight / weight.sum())]
        weight = weight.astype(np.float32)[:, None]
        for _ in range(12):
            group = np.argmax(rest @ centres.T, 1)
            sums = np.zeros_like(centres)
            for i in range(0, len(rest), 4096):
                np.add.at(sums, group[i:i + 4096], rest[i:i + 4096] * weight[i:i + 4096])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        out[known[alone:]] = alone + group
    return out


def _pairs_of(before: np.ndarray, target: np.ndarray) -> Pairs:
    def pairs(row: np.ndarray, column: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        return np.bincount(row[before] * shape[1] + column[target], minlength=shape[0] * shape[1]).reshape(shape).astype(np.float32)
    return pairs


def train(texts: list[np.ndarray], vocabulary: int, end: int, steps: int = 500, seed: int = 7,
          pairs: Pairs | None = None) -> Attention:
    """Fit the attention weights to lists of ids by Adam on random windows.

    ``pairs`` counts neighbouring ids by a group of the first and a group of the second, as a matrix.
    Classes and what follows an id come from it.  Without it the texts themselves are counted, and
    the model keeps the counts of their id sequences.
    """
    rng = np.random.default_rng(seed)
    begin = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
    target, before, start = with_ends(np.concatenate([np.zeros(0, np.int64), *texts]), begin, end)
    own = pairs is None
    pairs = pairs or _pairs_of(before, target)
    each = np.arange(vocabulary)
    count = pairs(np.zeros_like(each), each, (1, vocabulary))[0].astype(float)
    class_of = _classes(count, pairs, CLASSES, rng)
    plain = (count + 0.1) / np.bincount(class_of, count + 0.1)[class_of]
    after = np.array(pairs(each, class_of, (vocabulary, CLASSES)), np.float32)
    usual = np.full((CLASSES, CLASSES), 0.05) + after.sum(0, dtype=float) / max(1, after.sum(dtype=float))
    np.add.at(usual, class_of, after)
    after += (WEIGHT * usual / usual.sum(1, keepdims=True)).astype(np.float32)[class_of]
    after /= after.sum(1, keepdims=True)
    np.log(after, out=after)
    found = with_totals(*np.unique(sequence_keys(target, before, start, class_of, end), return_counts=True)) if own else None
    ids = np.append(end, target)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"embed": draw(CLASSES, WIDTH) * 4, "q": draw(WIDTH, WIDTH), "k": draw(WIDTH, WIDTH), "v": draw(WIDTH, WIDTH),
               "distance": np.zeros(LENGTH, np.float32), "out": np.zeros((WIDTH, CLASSES), np.float32)}
    windows = (_windows(ids, rng.integers(0, max(1, len(ids) - LENGTH), BATCH)) for _ in range(steps if len(ids) > 1 else 0))
    weights = _descend(weights, class_of, after, windows, lambda step: 0.01 * min(1, step / 20) * (1 - 0.9 * step / steps))
    return Attention(class_of, plain, end, after=after, found=found, **_tables(weights))


def _windows(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The ids from each place on, with the one that follows the window."""
    return ids[np.minimum(first[:, None] + np.arange(LENGTH + 1), len(ids) - 1)]


def _tables(w: Weights) -> dict:
    """The fields of ``Attention`` that follow from the weights."""
    table = lambda name: (w["embed"] @ w[name]).astype(np.float32)
    return {"query": table("q") * _SCALE, "key": table("k"), "value": table("v"), "distance": w["distance"], "out": w["out"], "weights": w}


def with_weights(model: Attention, weights: Weights) -> Attention:
    return replace(model, **_tables(weights))


def continued(model: Attention, texts: Iterable[tuple[np.ndarray, np.ndarray]], seed: int = 7) -> tuple[Weights, int]:
    """The weights after one pass over every id of further texts, and the number of windows these fill.

    Texts come in groups, each as all ids and where its texts begin.
    """
    rng, seen = np.random.default_rng(seed), 0

    def windows() -> Iterator[np.ndarray]:
        nonlocal seen
        for own, begin in texts:
            ids = np.append(model.end, with_ends(own, begin, model.end)[0])
            first = rng.permutation(np.arange(0, len(ids) - 1, LENGTH))
            seen += len(first)
            for i in range(0, len(first), BATCH):
                yield _windows(ids, first[i:i + BATCH])

    weights = _descend(model.weights, model.class_of, model.after, windows(), lambda step: 0.001 * min(1, step / 20))
    return weights, seen


def _descend(w: Weights, class_of: np.ndarray, after: np.ndarray, windows: Iterable[np.ndarray], rate: Callable[[int], float]) -> Weights:
    """Fit the weights by one step of Adam for each batch of windows."""
    w = dict(w)
    mean, square = ({n: np.zeros_like(x) for n, x in w.items()} for _ in range(2))
    lag = np.arange(LENGTH)[:, None] - np.arange(LENGTH)[None, :]
    unit = np.eye(CLASSES, dtype=np.float32)
    for step, ids in enumerate(windows, 1):
        window = class_of[ids]
        here, following = unit[window[:, :-1]], unit[window[:, 1:]]
        x = here @ w["embed"]
        q, k, v = x @ w["q"] * _SCALE, x @ w["k"], x @ w["v"]
        a = q @ k.transpose(0, 2, 1) + np.where(lag >= 0, w["distance"][np.maximum(lag, 0)], _MASKED)
        a = np.exp(a - a.max(2, keepdims=True))
        a /= a.sum(2, keepdims=True)
        h = a @ v
        p = h @ w["out"] + after[ids[:, :-1]]
        p = np.exp(p - p.max(2, keepdims=True))
        p /= p.sum(2, keepdims=True)
        d = (p - following) / following[..., 0].size
        flat = lambda m: m.reshape(-1, m.shape[-1])
        dh = d @ w["out"].T
        da = dh @ v.transpose(0, 2, 1)
        da = a * (da - (da * a).sum(2, keepdims=True))
        dq, dk, dv = da @ k * _SCALE, da.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        dx = dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
        slope = {"embed": flat(here).T @ flat(dx), "q": flat(x).T @ flat(dq), "k": flat(x).T @ flat(dk),
                 "v": flat(x).T @ flat(dv), "out": flat(h).T @ flat(d),
                 "distance": np.bincount(np.maximum(lag, 0).ravel(), np.where(lag >= 0, da.sum(0), 0).ravel(), LENGTH)}
        for name, g in slope.items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g * g
            change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-7)
            w[name] = (w[name] - rate(step) * change).astype(np.float32)
    return w
