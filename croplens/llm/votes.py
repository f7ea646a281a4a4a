"""Combining rules that vote or abstain, without labelled examples.

Each rule votes 1, 0 or abstains (-1) on an item. Expectation-maximisation
estimates how often each rule casts each vote in either class, from nothing but
how often each combination of votes occurs. There are at most 3**rules
combinations, so the counts are a small table whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

VOTES = (-1, 0, 1)


@dataclass(frozen=True)
class VoteModel:
    """Log-odds for class 1: ``bias`` plus ``weights[rule][vote + 1]`` of every rule."""

    bias: float
    weights: tuple[tuple[float, float, float], ...]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of votes."""
        table = np.array(self.weights)
        score = self.bias + table[np.arange(len(table)), np.asarray(votes, dtype=np.int64) + 1].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))

    def posterior_column(self, votes: Column) -> Column:
        """The same for an array column of votes."""
        score = F.lit(self.bias)
        for i, (abstain, against, in_favour) in enumerate(self.weights):
            score = score + F.when(votes[i] == 1, in_favour).when(votes[i] == 0, against).otherwise(abstain)
        return 1 / (1 + F.exp(-score))


def fit_votes(patterns: Sequence[Sequence[int]], counts: Sequence[float], share: float,
              expected: tuple[tuple[float, float, float], tuple[float, float, float]],
              strength: float = 20.0, most_wrong: float = 0.003, rounds: int = 60) -> VoteModel:
    """Estimate how rules vote from vote combinations and how often each occurs.

    ``share`` is the first guess of the share of class 1; ``expected`` gives the
    shares of abstentions, 0 and 1 votes expected in class 0 and in class 1,
    which weigh as much as ``strength`` items. Without items they are the model.
    A rule casts a wrong vote on at most ``most_wrong`` of a class: without that
    bound, rules that never fire together would be taken for marks of either class.
    """
    expected_votes = np.array(expected)
    weight = np.array(counts, dtype=np.float64)
    votes = np.array(patterns, dtype=np.int64).reshape(len(weight), -1)
    rules = votes.shape[1]
    cast = np.stack([votes == vote for vote in VOTES], axis=2).astype(np.float64)
    chance = np.repeat(expected_votes[:, None, :], rules, axis=1)
    for _ in range(rounds):
        model = VoteModel(float(np.log(share / (1 - share))),
                          tuple(tuple(row) for row in np.log(chance[1] / chance[0]).tolist()))
        if not len(weight):
            break
        likely = model.posterior(votes)
        share = float(np.clip((likely @ weight + share) / (weight.sum() + 1), 1e-4, 1 - 1e-4))
        for side, belief in enumerate((1 - likely, likely)):
            seen = np.einsum("i,irv->rv", belief * weight, cast)
            chance[side] = (seen + strength * expected_votes[side]) / ((belief * weight).sum() + strength)
            chance[side] = np.maximum(chance[side], 1e-4)
            excess = np.maximum(chance[side][:, 2 - side] - most_wrong, 0)
            chance[side][:, 2 - side] -= excess
            chance[side][:, 0] += excess
    return model
