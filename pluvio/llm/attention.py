"""A small causal self-attention model over subword ids, in numpy.

The next id is predicted in two steps, its group and then its place in the group, so that no step compares all ids.
Each step starts from what the corpus' counts say of the id before, or of the beginning of the word where that is a
frequent one; one attention layer over the window before corrects them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

GROUP_BITS = 5
GROUP = 1 << GROUP_BITS  # ids in a group
SHAPES = {"ids": ("v", "d"), "places": ("w", "d"), "query": ("d", "d"), "key": ("d", "d"), "value": ("d", "d"),
          "out": ("d", "d"), "to_group": ("d", "g"), "group": ("g", "d"), "to_member": ("d", "m")}


def sizes(v: int, w: int, d: int) -> dict[str, tuple[int, int]]:
    size = {"v": v, "w": w, "d": d, "g": v // GROUP, "m": GROUP}
    return {name: (size[a], size[b]) for name, (a, b) in SHAPES.items()}


def fresh_weights(v: int, w: int, d: int, seed: int) -> np.ndarray:
    """Small random weights, flat. What leads to the predictions is zero, so that the first ones are those of the counts."""
    random = np.random.default_rng(seed)
    return np.concatenate([np.zeros(a * b) if name.startswith("to_") else random.normal(size=a * b) / np.sqrt(d)
                           for name, (a, b) in sizes(v, w, d).items()]).astype(np.float32)


def split_weights(flat: np.ndarray, v: int, w: int, d: int) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, (a, b) in sizes(v, w, d).items():
        out[name] = flat[at:at + a * b].reshape(a, b)
        at += a * b
    return out


@dataclass
class Counts:
    """What counts say of the next id: log-probabilities of its group and, for each group, of the member.

    The first rows are by the id before, the others are for frequent beginnings of words: `next_row[row, id]` is the row
    that holds behind an id that came at `row`.
    """

    groups: np.ndarray
    members: np.ndarray
    next_row: np.ndarray

    @classmethod
    def of(cls, chances: np.ndarray, steps: dict[tuple[int, int], int]) -> Counts:
        """`steps` names the rows of beginnings by the row and the id that lead to them."""
        by_group = chances.reshape(len(chances), -1, GROUP)
        groups = by_group.sum(axis=2)
        next_row = np.tile(np.arange(chances.shape[1], dtype=np.uint16), (len(chances), 1))
        for (row, i), to in steps.items():
            next_row[row, i] = to
        return cls(np.log(groups).astype(np.float32), np.log(by_group / groups[:, :, None]).astype(np.float32).reshape(-1, GROUP),
                   next_row)

    def rows_of(self, seen: np.ndarray) -> np.ndarray:
        """The row for each place of some windows of ids."""
        rows, flat = seen.T.copy(), self.next_row.ravel()
        for i in range(1, len(rows)):
            rows[i] = flat.take(rows[i - 1] * self.next_row.shape[1] + rows[i])
        return rows.T


def smoothed(counts: np.ndarray, towards: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """Chances from counts by row, with `weight` draws from other chances."""
    return (counts + weight * towards) / (counts.sum(axis=-1, keepdims=True) + weight)


def exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp(x), and its sums over the last axis."""
    np.exp(x, out=x)
    total = x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], np.float32)
    return x, total.reshape(x.shape[:-1]) + np.float32(1e-30)


def sums_by(key: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows with each key below n."""
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    order = np.argsort(key, kind="stable")
    found, first = np.unique(key[order], return_index=True)
    out[found] = np.add.reduceat(rows[order], first, axis=0)
    return out


class Model:
    """Weights and counts; `window` ids are seen at most, `d` numbers stand for each."""

    def __init__(self, weights: np.ndarray, counts: Counts, window: int, d: int):
        self.flat, self.counts, self.window, self.d = weights, counts, window, d
        self.v = counts.groups.shape[1] * GROUP
        self.most = (np.sqrt(1 + 320 / d) - 1) / 2  # the greatest weight: d * (1 + most) * most is 80
        self.w = split_weights(self.flat, self.v, window, d)
        self.hidden = np.triu(np.full((window, window), -1e9, np.float32), 1)  # later places

    def attend(self, seen: np.ndarray) -> dict[str, np.ndarray]:
        """What each place of some windows of ids knows of itself and of those before, as `h`; one row for each place."""
        w, (n, window), f = self.w, seen.shape, {}
        by_window = lambda a: a.reshape(n, window, self.d)
        f["x"] = (w["ids"].take(seen, axis=0) + w["places"][:window]).reshape(-1, self.d)
        f["q"], f["k"], f["v"] = (by_window(f["x"] @ w[name]) for name in ("query", "key", "value"))
        scores = (f["q"] * np.float32(1 / np.sqrt(self.d))) @ np.ascontiguousarray(f["k"].transpose(0, 2, 1))
        scores += self.hidden[:window, :window]
        f["p"], f["p_sum"] = exponentials(np.minimum(scores, np.float32(60), out=scores))
        f["c"] = (f["p"] @ f["v"] / f["p_sum"][..., None]).reshape(-1, self.d)
        f["h"] = np.tanh(f["x"] + f["c"] @ w["out"])
        return f

    def predict(self, h: np.ndarray, rows: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of the groups, and of the members of each following id's group; those ids' members and groups."""
        group = following >> GROUP_BITS
        to_group = h @ self.w["to_group"]
        to_group += self.counts.groups.take(rows, axis=0)
        to_member = (h + self.w["group"].take(group, axis=0)) @ self.w["to_member"]
        to_member += self.counts.members.take(rows * (self.v // GROUP) + group, axis=0)
        return to_group, to_member, group, following & GROUP - 1

    def chances(self, seen: np.ndarray, following: np.ndarray, counts: np.ndarray, first_groups: int
                ) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probabilities of each following id that counts, and of any id of the first groups in its place."""
        h, rows = self.attend(seen)["h"], self.counts.rows_of(seen)
        to_group, to_member, group, member = self.predict(h[counts.ravel()], rows[counts], following[counts])
        row, total = np.arange(len(group)), np.zeros(len(group), np.float32)
        for scores, right in ((to_member, member), (to_group, group)):
            total += scores.ravel().take(row * scores.shape[1] + right)
            e, e_sum = exponentials(scores)
            total -= np.log(e_sum)
        first = (np.arange(e.shape[1]) < first_groups).astype(np.float32)
        return total, np.log((e @ first + np.float32(1e-30)) / e_sum)

    def gradient(self, seen: np.ndarray, following: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss over the places that count, flat."""
        w, f, row = self.w, self.attend(seen), np.arange(seen.size)
        to_group, to_member, group, member = self.predict(f["h"], self.counts.rows_of(seen).ravel(), following.ravel())
        share = (counts / max(1, counts.sum())).astype(np.float32).reshape(-1, 1)
        errors = []
        for scores, right in ((to_group, group), (to_member, member)):
            d, total = exponentials(scores)
            d /= total[:, None]
            d[row, right] -= 1
            d *= share
            errors.append(d)
        dg, dm = errors
        by_member = dm @ w["to_member"].T
        dz = (dg @ w["to_group"].T + by_member) * (1 - f["h"] ** 2)
        dc = (dz @ w["out"].T).reshape(f["v"].shape)
        p = f["p"] / f["p_sum"][..., None]
        dp = dc @ f["v"].transpose(0, 2, 1)
        # The sum of p * dp over a row is the same as that of c * dc.
        ds = p * (dp - (f["c"].reshape(dc.shape) * dc).sum(axis=-1, keepdims=True)) * np.float32(1 / np.sqrt(self.d))
        flat = lambda a: a.reshape(-1, self.d)
        dq, dk, dv = flat(ds @ f["k"]), flat(ds.transpose(0, 2, 1) @ f["q"]), flat(p.transpose(0, 2, 1) @ dc)
        dx = dz + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        g = {"to_group": f["h"].T @ dg, "to_member": (f["h"] + w["group"][group]).T @ dm, "out": f["c"].T @ dz,
             "query": f["x"].T @ dq, "key": f["x"].T @ dk, "value": f["x"].T @ dv, "places": np.zeros_like(w["places"]),
             "ids": sums_by(seen.ravel(), dx, self.v), "group": sums_by(group, by_member, self.v // GROUP)}
        g["places"][:seen.shape[1]] = dx.reshape(*seen.shape, self.d).sum(axis=0)
        return np.concatenate([g[name].ravel() for name in SHAPES])

    def learn(self, windows: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float = 0.01) -> int:
        """One step of Adam for each batch (seen, following, counts); returns the number of places learned from."""
        first, second, n = np.zeros_like(self.flat), np.zeros_like(self.flat), 0
        for step, (seen, following, counts) in enumerate(windows, 1):
            g = self.gradient(seen, following, counts)
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            self.flat -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            # Within these bounds, no exponential of a prediction can overflow.
            np.clip(self.flat, -self.most, self.most, out=self.flat)
            n += int(counts.sum())
        return n


def windows_of(first: np.ndarray, predicted: np.ndarray, window: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts in one row of ids, as places, and which of these count.

    Text i starts at place `first[i]`, and the `predicted[i]` ids after it are to be predicted, each from the place
    before. In the first window of a text all places count, in later ones the last `step`, so that each counts once.
    """
    n = np.where(predicted > 0, 1 + np.maximum(0, -(-(predicted - window) // step)), 0)
    text = np.repeat(np.arange(len(n)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    offset = np.arange(window)
    place = (number * step)[:, None] + offset
    last = predicted[text][:, None]
    counts = (place < last) & ((number == 0)[:, None] | (offset >= window - step))
    return first[text][:, None] + np.minimum(place, last - 1), counts


def log_chances(model: Model, ids: np.ndarray, first: np.ndarray, predicted: np.ndarray, step: int, first_groups: int,
                batch: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """`Model.chances` of every id of the texts, at the place before it."""
    seen, counts = windows_of(first, predicted, model.window, step)
    out = np.zeros((2, len(ids)), np.float32)
    for lo in range(0, len(seen), batch):
        places, count = seen[lo:lo + batch], counts[lo:lo + batch]
        for total, found in zip(out, model.chances(ids[places], ids[places + 1], count, first_groups)):
            total[places[count]] = found
    return out[0], out[1]
