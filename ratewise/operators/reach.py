"""Which items can be among a user's best at all, found without scoring them.

A vector is described by its length and its angle to an axis, the mean item vector. The score of a user
vector of length 1 at angle a and an item of length l at angle b is at most l * cos(a - b). Users are put in groups of
similar angle that surely reach a similar score with their k-th best item; a group only needs the items
whose bound is as high. Samples decide on the axis, the groups and their number, never on the result: whatever the
samples missed, a user who fits no group goes to group 0, which needs every item.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The functions below run in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLED = 20_000

# Equal ranges of angles from 0 to pi.
_RANGES = 48

# Items by which a group's users are told what they surely reach, for each range of angles.
TRIAL_ITEMS = 256

# Bounds are rounded up by this share of the vectors' lengths.
SLACK = 1e-6


def mean_axis(vectors: np.ndarray) -> np.ndarray:
    """The direction of the mean vector. Bounds hold for any axis, so one without a direction gets the first."""
    mean = vectors.mean(axis=0)
    length = np.linalg.norm(mean)
    return mean / length if np.isfinite(length) and length > 0 else np.eye(len(mean))[0]


def polar(vectors: np.ndarray, axis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lengths, angles to the axis); a vector of length 0 has angle 0."""
    length = np.linalg.norm(vectors, axis=1)
    return length, np.arccos(np.clip(vectors @ axis / np.where(length > 0, length, np.inf), -1, 1)) * (length > 0)


def highest_scores(length: np.ndarray, angle: np.ndarray, low, high) -> np.ndarray:
    """The most that items can score with a user vector of length 1 at an angle from `low` to `high`."""
    return length * (np.cos(np.maximum(np.maximum(low - angle, angle - high), 0)) + SLACK)


def flat_lists(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every element of a column of lists; NULL has none."""
    sizes = np.array([0 if x is None else len(x) for x in lists], dtype=np.int64)
    values = [x for x in lists if x is not None and len(x)]
    return np.repeat(np.arange(len(sizes)), sizes), np.concatenate(values).astype(np.int64) if values else np.empty(0, np.int64)


@dataclass
class Groups:
    """Group 0 holds the users who fit no other; `shares` estimates the groups' shares of all users, and `needed` the
    shares of all items that they need."""

    k: int
    axis: np.ndarray
    trials: dict[int, tuple[np.ndarray, np.ndarray]]
    ranges: np.ndarray
    floors: np.ndarray
    shares: np.ndarray
    needed: np.ndarray

    def surely_reached(self, users: np.ndarray, rated: pd.Series | None, in_range: int) -> np.ndarray:
        """The score, by unit of length, of each user's k-th best unrated trial item."""
        ids, vectors = self.trials[in_range]
        scores = users @ vectors.T
        if rated is not None:
            row, item = flat_lists(rated)
            at = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
            known = ids[at] == item
            scores[row[known], at[known]] = -np.inf
        return np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k]

    def of_users(self, users: np.ndarray, rated: pd.Series | None = None) -> np.ndarray:
        length, angle = polar(users, self.axis)
        ranges, found = _range_of(angle), np.zeros(len(users), dtype=np.int32)
        for r in self.trials:
            rows = np.nonzero((ranges == r) & (length > 0))[0]
            if len(rows):
                reached = self.surely_reached(users[rows] / length[rows, None], None if rated is None else rated.iloc[rows], r)
                groups = np.nonzero(self.ranges == r)[0]
                place = np.searchsorted(self.floors[groups], reached, side="right")
                found[rows] = np.concatenate([[0], groups])[place]
        return found

    def is_needed(self, items: np.ndarray) -> np.ndarray:
        """Whether each item (row) is needed by each group (column)."""
        length, angle = polar(items, self.axis)
        low, high = _limits(self.ranges)
        needed = highest_scores(length[:, None], angle[:, None], low, high) >= self.floors - SLACK * length[:, None]
        needed[:, 0] = True
        return needed

    def needing(self, items: np.ndarray) -> pd.Series:
        """The groups that need each item."""
        row, group = np.nonzero(self.is_needed(items))
        return pd.Series(np.split(group.astype(np.int32), np.searchsorted(row, np.arange(1, len(items)))))


def _range_of(angle: np.ndarray) -> np.ndarray:
    return np.minimum(np.nan_to_num(angle) * _RANGES / np.pi, _RANGES - 1).astype(int)


def _limits(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ranges * np.pi / _RANGES, (ranges + 1) * np.pi / _RANGES


def _sample(vectors: DataFrame, n: int) -> np.ndarray:
    rows = vectors.select("features").sample(min(1.0, _SAMPLED / n), seed=1).collect()
    return np.array([r[0] for r in rows], dtype=np.float64)


def _trial_items(items: DataFrame, axis: np.ndarray, ranges: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each range of angles the items with the highest bounds: their numbers, ascending, and vectors."""

    def best(batches):
        kept = {}
        for batch in batches:
            vectors, ids = np.stack(batch["features"].to_numpy()).astype(np.float64), batch["item_idx"].to_numpy()
            length, angle = polar(vectors, axis)
            for r in ranges:
                new = highest_scores(length, angle, *_limits(r)), ids, vectors
                old = kept.get(r)
                bound, number, vector = new if old is None else (np.concatenate(pair) for pair in zip(old, new))
                top = np.argpartition(-bound, TRIAL_ITEMS)[:TRIAL_ITEMS] if len(bound) > TRIAL_ITEMS else slice(None)
                kept[r] = bound[top], number[top], vector[top]
        for r, (bound, number, vector) in kept.items():
            yield pd.DataFrame({"range": int(r), "item_idx": number, "bound": bound, "features": list(vector)})

    found = items.select("item_idx", "features").mapInPandas(best, "range int, item_idx int, bound double, features array<double>")
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.col("bound").desc(), "item_idx"))
    rows = found.withColumn("place", place).where(F.col("place") <= TRIAL_ITEMS).orderBy("range", "item_idx").collect()
    of = lambda r: [row for row in rows if row["range"] == r]
    return {int(r): (np.array([x.item_idx for x in of(r)]), np.array([x.features for x in of(r)])) for r in ranges}


def group_users(users: DataFrame, items: DataFrame, n_users: int, n_items: int, k: int) -> Groups | None:
    """Groups for finding the `k` best items (``item_idx, features``) of `users` (``features``); None if the
    samples are empty."""
    some_users, some_items = _sample(users, n_users), _sample(items, n_items)
    if not len(some_users) or not len(some_items):
        return None
    axis = mean_axis(some_items)
    length, angle = polar(some_users, axis)
    ranges = _range_of(angle)
    trials = _trial_items(items, axis, np.unique(ranges[length > 0]))
    groups = Groups(k, axis, trials, np.array([-1]), np.array([-np.inf]), np.array([0.01]), np.array([1.0]))
    for r in trials:
        rows = (ranges == r) & (length > 0)
        reached = np.sort(groups.surely_reached(some_users[rows] / length[rows, None], None, r))
        # A little below the sample's lowest, so that few other users fall below it.
        lowest = reached[0] - (reached[len(reached) // 2] - reached[0]) / 4
        floors = np.unique([lowest, *(reached[len(reached) * part // 10] for part in (1, 5) if len(reached) > 200)])
        groups.ranges = np.append(groups.ranges, np.full(len(floors), r))
        groups.floors = np.append(groups.floors, floors)
        groups.shares = np.append(groups.shares, np.diff(np.append(np.searchsorted(reached, floors), len(reached))) / len(some_users))
    groups.needed = groups.is_needed(some_items).mean(axis=0)
    return groups
