"""A small causal self-attention model of tokens, trained in numpy.

Tokens are read in overlapping windows: each window of ``BACK + STEP`` tokens predicts its last
``STEP``, so every token is predicted once and sees at least ``BACK`` tokens before it.

A token is predicted in steps. Attention tells its group from all tokens of the window before it; counts tell its
class in the group from the class before it, and the token in the class. Most common tokens are classes of their own.
Groups hold classes that stand between similar neighbours.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BACK = 16
STEP = 32
CLASSES = 1024
GROUPS = 64
WIDTH = 16


def windows(tokens: np.ndarray, offsets: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of every window, and the positions of the tokens it predicts (-1 for none)."""
    sizes = np.diff(offsets)
    count = -(-sizes // STEP)
    # Documents are laid out with blanks before and after them, so that each window is one run of places.
    room = count * STEP + BACK + 1
    begin = np.cumsum(room) - room
    place = np.arange(len(tokens)) + np.repeat(begin + BACK - offsets[:-1], sizes)
    padded, ahead = np.full(room.sum(), blank), np.full(room.sum(), -1)
    padded[place + 1], ahead[place] = tokens, np.arange(len(tokens))  # the input at a place is the token before it
    document = np.repeat(np.arange(len(sizes)), count)
    first = begin[document] + (np.arange(len(document)) - (np.cumsum(count) - count)[document]) * STEP
    if not len(first):
        return np.zeros((0, BACK + STEP), np.int64), np.zeros((0, STEP), np.int64)
    return sliding_window_view(padded, BACK + STEP)[first], sliding_window_view(ahead, STEP)[first + BACK]


def class_pairs(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each class (columns) follows each other one (rows, the last for a document's start)."""
    before = np.concatenate([[CLASSES], classes[:-1]]).astype(np.int64)[:len(classes)]
    before[offsets[:-1][np.diff(offsets) > 0]] = CLASSES
    return np.bincount(before * CLASSES + classes, minlength=(CLASSES + 1) * CLASSES).reshape(-1, CLASSES)


def alike(pairs: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Deal classes to groups by which classes stand before and after them (k-means from the commonest classes)."""
    sides = [pairs.T, pairs[:-1]]
    profile = np.hstack([np.sqrt(side / np.maximum(side.sum(1, keepdims=True), 1)) for side in sides]).astype(np.float32)
    count, centres = pairs.sum(0), profile[:GROUPS]
    for _ in range(rounds):
        group = np.argmax(profile @ centres.T - (centres ** 2).sum(1) / 2, 1)
        member = np.where(group == np.arange(GROUPS)[:, None], count + 1e-3, 0).astype(np.float32)
        centres = member @ profile / np.maximum(member.sum(1, keepdims=True), 1e-9)
    return group


def _across(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Products of all columns of ``x`` and ``y`` over all windows.

    Windows are multiplied one by one, as numpy would split one tall product among threads that mostly wait.
    """
    return (x.transpose(0, 2, 1) @ y).sum(0)


def _total(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, each kept as a row of one."""
    return (x @ np.ones(x.shape[-1], np.float32))[..., None]


class Attention:
    """All weights stand in one vector, ``weights``; ``w`` names its parts.

    Keys and values are never computed: queries are compared with the inputs themselves, through the product of the
    weights on both sides, and inputs are mixed before they are weighted. Shares are divided by their sum only where they
    have been multiplied with narrow matrices.
    """

    shapes = {"e": (CLASSES + 1, WIDTH), "p": (BACK + STEP, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH),
              "o": (WIDTH, WIDTH), "u": (WIDTH, GROUPS), "b": (GROUPS,)}

    def __init__(self, symbols: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = np.concatenate([rng.standard_normal(np.prod(s)) * (0.0 if k == "b" else 0.3 / (1 if k in "ep" else 1.5))
                                       for k, s in self.shapes.items()]).astype(np.float32)
        self.mask = np.where(np.arange(BACK + STEP)[None] <= np.arange(STEP)[:, None] + BACK, 0, -1e9).astype(np.float32)
        self.seen = (self.mask == 0).astype(np.float32)
        self.symbols = symbols
        self.moments = None

    @property
    def w(self) -> dict[str, np.ndarray]:
        parts, low = {}, 0
        for name, shape in self.shapes.items():
            high = low + math.prod(shape)
            parts[name], low = self.weights[low:high].reshape(shape), high
        return parts

    def _attend(self, w: dict[str, np.ndarray], inputs: np.ndarray):
        """The state before each predicted token, with all that led to it."""
        x = w["e"].take(inputs, 0)
        x += w["p"]
        last, across = x[:, BACK:], np.ascontiguousarray(x.transpose(0, 2, 1))
        q = last @ (w["q"] @ w["k"].T * np.float32(WIDTH ** -0.5))
        a = q @ across
        if a.size and max(a.max(), -a.min()) > 40:  # exponentials could overflow or all vanish
            a += self.mask
            a -= a.max(-1, keepdims=True)
            np.exp(a, out=a)
        else:
            np.exp(a, out=a)
            a *= self.seen
        total = _total(a)
        mixed = a @ x
        mixed /= total
        return x, last, across, q, a, total, mixed, last + mixed @ (w["v"] @ w["o"])

    def _group_scores(self, w: dict[str, np.ndarray], h: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Scores of all groups, shifted where their exponentials could overflow."""
        z = h @ w["u"]
        large = z.size and max(z.max(), -z.min()) + np.abs(w["b"]).max() > 60
        z += (self.follows + w["b"]).take(inputs[:, BACK:], 0)
        if large:
            z -= z.max(-1, keepdims=True)
        return z

    def learn_classes(self, count: np.ndarray) -> None:
        """Deal symbols to classes by how often each occurs."""
        count = count + 0.1
        self.chance = np.log(count / count.sum())
        order = np.argsort(-count, kind="stable")
        single = CLASSES * 3 // 4
        self.of = np.empty(self.symbols, np.int16)
        self.of[order[:single]] = np.arange(min(single, self.symbols))
        rest = np.cumsum(count[order[single:]])
        self.of[order[single:]] = single + np.minimum(rest / rest[-1:] * (CLASSES - single), CLASSES - single - 1).astype(np.int16)
        self.share = np.log(np.maximum(np.bincount(self.of, np.exp(self.chance), CLASSES), 1e-30)).astype(np.float32)

    def learn_pairs(self, pairs: np.ndarray) -> None:
        """Learn how likely each class is after each other one; rare ones lean on the class frequencies."""
        chance = (pairs + 10 * np.exp(self.share)) / (pairs.sum(1, keepdims=True) + 10)
        self.group = alike(pairs)
        groups = np.maximum(chance @ (self.group[:, None] == np.arange(GROUPS)), 1e-30)
        self.follows = np.log(groups).astype(np.float32)
        self.inside = np.log(chance / groups[:, self.group]).astype(np.float32)

    def fit(self, tokens: np.ndarray, offsets: np.ndarray, steps: int = 600, batch: int = 64) -> Attention:
        """Learn classes, their frequencies and the weights from documents of symbols."""
        self.learn_classes(np.bincount(tokens, minlength=self.symbols))
        self.learn_pairs(class_pairs(self.of[tokens], offsets))
        return self.start(tokens, offsets, steps, batch)

    def start(self, tokens: np.ndarray, offsets: np.ndarray, steps: int = 600, batch: int = 64) -> Attention:
        """Fit the weights to random windows, in steps that become smaller."""
        inputs, ahead = windows(self.of[tokens], offsets, CLASSES)
        groups, rng = self.group[self.of[tokens]], np.random.default_rng(1)
        for step in range(1, steps + 1 if len(inputs) else 1):
            rows = rng.integers(0, len(inputs), batch)
            self._step(inputs[rows], ahead[rows].ravel(), groups, 0.01 * (1 - step / (steps + 1)))
        self.moments = None
        return self

    def go_on(self, tokens: np.ndarray, offsets: np.ndarray, batch: int = 64, rate: float = 0.001) -> int:
        """Fit the weights further, to every window once; returns the number of windows."""
        classes = self.of[tokens]
        inputs, ahead = windows(classes, offsets, CLASSES)
        groups = self.group[classes]
        order = np.random.default_rng(2).permutation(len(inputs))
        for low in range(0, len(order), batch):
            rows = order[low:low + batch]
            self._step(inputs[rows], ahead[rows].ravel(), groups, rate)
        return len(inputs)

    def _step(self, inputs: np.ndarray, target: np.ndarray, groups: np.ndarray, rate: float) -> None:
        if self.moments is None:
            self.moments = [0, np.zeros_like(self.weights), np.zeros_like(self.weights)]
        self.moments[0] += 1
        step, m, s = self.moments
        slope = self._slope(inputs, target, groups)
        m += np.float32(0.1) * (slope - m)
        s += np.float32(0.01) * (slope * slope - s)
        self.weights -= np.float32(rate / (1 - 0.9 ** step)) * m / (np.sqrt(s * np.float32(1 / (1 - 0.99 ** step))) + np.float32(1e-8))

    def _slope(self, inputs: np.ndarray, target: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """How the mean of -log(chance of the right group) changes with each weight."""
        w = self.w
        x, last, across, q, a, total, mixed, h = self._attend(w, inputs)
        z = self._group_scores(w, h, inputs)
        np.exp(z, out=z)
        real, chances = np.flatnonzero(target >= 0), _total(z)
        z.reshape(-1)[real * GROUPS + groups[target[real]]] -= chances.reshape(-1)[real]
        share = np.zeros_like(chances)  # each token counts the same, places without one not at all
        share.reshape(-1)[real] = 1 / max(len(real), 1)
        share /= chances
        g = {"u": _across(h * share, z), "b": _across(share, z)}
        dh = z @ w["u"].T
        dh *= share
        both = _across(mixed, dh)
        g["v"], g["o"] = both @ w["o"].T, w["v"].T @ both
        dm = dh @ (w["v"] @ w["o"]).T
        dm /= total
        da = dm @ across
        da -= _total(dm * mixed)
        da *= a
        dq = da @ x
        both = _across(last, dq) * np.float32(WIDTH ** -0.5)
        g["q"], g["k"] = both @ w["k"], both.T @ w["q"]
        dx = a.transpose(0, 2, 1) @ dm
        dx += da.transpose(0, 2, 1) @ q
        dx[:, BACK:] += dh + dq @ (w["k"] @ w["q"].T * np.float32(WIDTH ** -0.5))
        g["p"] = dx.sum(0)
        g["e"] = np.zeros_like(w["e"])
        half = WIDTH // 2  # two numbers are added at a time, as one complex number
        place = inputs.reshape(-1, 1) * half + np.arange(half)
        np.add.at(g["e"].reshape(-1).view(np.complex64), place.ravel(), dx.reshape(-1).view(np.complex64))
        return np.concatenate([g[name].ravel() for name in self.shapes])

    def log_ratios(self, tokens: np.ndarray, offsets: np.ndarray, batch: int = 64) -> np.ndarray:
        """Natural logarithm of how much likelier each token's class is after those before it."""
        classes = self.of[tokens]
        inputs, ahead = windows(classes, offsets, CLASSES)
        groups, before = self.group[classes], np.append(CLASSES, classes[:-1])[:len(classes)]
        before[offsets[:-1][np.diff(offsets) > 0]] = CLASSES
        out = self.inside[before, classes] - self.share[classes]
        w = self.w
        for low in range(0, len(inputs), batch):
            target = ahead[low:low + batch].ravel()
            z = self._group_scores(w, self._attend(w, inputs[low:low + batch])[-1], inputs[low:low + batch])
            real = np.flatnonzero(target >= 0)
            chosen = z.reshape(-1)[real * GROUPS + groups[target[real]]]
            np.exp(z, out=z)
            out[target[real]] += chosen - np.log(_total(z)).reshape(-1)[real]
        return out

    def log_chances(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each token after those before it."""
        return self.log_ratios(tokens, offsets) + self.chance[tokens]
