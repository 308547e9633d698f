"""Probabilities of the words of one group after given contexts, by a binary tree of logistic decisions.

The words are sorted by frequency and halved by their counts again and again, so every word is a leaf and
the probabilities of all words after one context sum to 1. Each decision starts from the counts and has
weights of its own for the context, fitted to all training positions that pass through it.
"""

from __future__ import annotations

import numpy as np

#: How strongly the weights of a decision are held at 0, in positions.
PULL = 30.0


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _standardised(learned: np.ndarray, scored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts whose components are uncorrelated and of equal spread over the learned ones, and a constant."""
    mean = learned.mean(0, dtype=float)
    spread, axes = np.linalg.eigh(np.cov(learned.T, bias=True) + 1e-9 * np.eye(learned.shape[1]))
    turn = axes / np.sqrt(np.maximum(spread, 0) + 1e-3 * spread.mean())
    return tuple(np.column_stack([(x - mean) @ turn, np.ones(len(x))]).astype(np.float32) for x in (learned, scored))


def _passing(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (sorted by word; rows: where each word's begin) that pass the decisions, and each one's decision."""
    n = rows[high] - rows[low]
    decision = np.repeat(np.arange(len(low)), n)
    return np.arange(len(decision)) + np.repeat(rows[low] - np.cumsum(n) + n, n), decision


def _sums_before(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each word and the end, the sum of x (a line per component) over all positions of the words before it."""
    by_word = np.stack([np.add.reduceat(component, rows[:-1], dtype=float) for component in x], 1)
    return np.concatenate([np.zeros((1, len(x))), np.cumsum(by_word, 0)])


def _fitted(x: np.ndarray, rows: np.ndarray, before: np.ndarray, start: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Weights of the decisions between the words from low and those from middle up to high, after two Newton steps.

    Before the first step all positions of a decision have the same probability, so it needs only the sums of its two sides.
    """
    n, p = rows[high] - rows[low], logistic(start)
    slope = before[high] - before[middle] - p[:, None] * (before[high] - before[low])
    weights = (slope / (n * (p * (1 - p)).astype(float) + PULL)[:, None]).astype(np.float32)
    here, decision = _passing(rows, low, high)
    seen, logit = x.take(here, 1), start[decision]
    for component, weight in zip(seen, weights.T, strict=True):
        logit += component * weight[decision]
    p, first = logistic(logit), np.cumsum(n) - n
    missed = (here >= rows[middle][decision]) - p
    slope = np.stack([np.add.reduceat(component * missed, first, dtype=float) for component in seen], 1) - PULL * weights
    return weights + (slope / (np.add.reduceat(p * (1 - p), first, dtype=float) + PULL)[:, None]).astype(np.float32)


def word_log_probabilities(learned: np.ndarray, contexts: np.ndarray, scored: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, int]:
    """Natural log-probability of each scored word after its context among the learned words.

    learned, scored: words; contexts, after: a row of numbers for each. A word that was not learned gets NaN.
    Returns the number of different learned words as well.
    """
    out = np.full(len(scored), np.nan)
    if not len(learned):
        return out, 0
    words, kind, counts = np.unique(learned, return_inverse=True, return_counts=True)
    by_count = np.argsort(-counts, kind="stable")
    place = np.empty_like(by_count)
    place[by_count] = np.arange(len(words))
    at = np.minimum(np.searchsorted(words, scored), len(words) - 1)
    known = np.flatnonzero(words[at] == scored)
    x, z = _standardised(contexts, after[known])
    leaf, goal = place[kind], place[at[known]]
    order, turn = np.argsort(leaf, kind="stable"), np.argsort(goal, kind="stable")
    x, z, leaf, goal, known = np.ascontiguousarray(x[order].T), z[turn], leaf[order], goal[turn], known[turn]
    rows, asked = (np.searchsorted(v, np.arange(len(words) + 1)) for v in (leaf, goal))
    before = _sums_before(x, rows)
    mass = np.concatenate([[0], np.cumsum(counts[by_count] + 1)])
    total = np.zeros(len(known))
    low, high = np.array([0]), np.array([len(words)])
    while len(low := low[(open_ := high - low > 1)]):
        high = high[open_]
        middle = np.clip(np.searchsorted(mass, (mass[low] + mass[high]) / 2), low + 1, high - 1)
        share = (mass[high] - mass[middle]) / (mass[high] - mass[low])
        start = np.log(share / (1 - share)).astype(np.float32)
        weights = _fitted(x, rows, before, start, low, middle, high)
        here, decision = _passing(asked, low, high)
        logit = start[decision] + np.einsum("ij,ij->i", z.take(here, 0), weights.take(decision, 0)).astype(float)
        total[here] -= np.logaddexp(0, np.where(goal[here] >= middle[decision], -logit, logit))
        low, high = np.column_stack([low, middle]).ravel(), np.column_stack([middle, high]).ravel()
    out[known] = total
    return out, len(words)
