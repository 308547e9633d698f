"""Word probabilities by trees of decisions, against one decision after another with every position counted."""

import numpy as np
import pytest

from riskframe.llm.word_trees import PULL, word_log_probabilities


def one_by_one(learned, contexts, word, after):
    """The same tree for one scored word, in double precision."""
    words, counts = np.unique(learned, return_counts=True)
    by_count = np.argsort(-counts, kind="stable")
    words, counts = words[by_count], counts[by_count]
    spread, axes = np.linalg.eigh(np.cov(contexts.T, bias=True) + 1e-9 * np.eye(contexts.shape[1]))
    turn = axes / np.sqrt(np.maximum(spread, 0) + 1e-3 * spread.mean())
    x, z = (np.append((c - contexts.mean(0)) @ turn, np.ones((len(c), 1)), 1) for c in (contexts, after[None]))
    place, mass = {w: i for i, w in enumerate(words)}, np.cumsum([0, *(counts + 1)])
    leaf, goal = np.array([place[w] for w in learned]), place[word]
    low, high, total = 0, len(words), 0.0
    while high - low > 1:
        middle = min(max(np.searchsorted(mass, (mass[low] + mass[high]) / 2), low + 1), high - 1)
        share = (mass[high] - mass[middle]) / (mass[high] - mass[low])
        start, here = np.log(share / (1 - share)), (leaf >= low) & (leaf < high)
        weights = np.zeros(x.shape[1])
        for _ in range(2):
            p = 1 / (1 + np.exp(-start - x[here] @ weights))
            weights += (((leaf[here] >= middle) - p) @ x[here] - PULL * weights) / ((p * (1 - p)).sum() + PULL)
        right = 1 / (1 + np.exp(-start - z[0] @ weights))
        total += np.log(right if goal >= middle else 1 - right)
        low, high = (middle, high) if goal >= middle else (low, middle)
    return total


@pytest.mark.parametrize("kinds", [1, 2, 60])
def test_trees_equal_single_decisions(kinds):
    rng = np.random.default_rng(kinds)
    learned = (rng.zipf(1.3, 900) % kinds).astype(np.uint64)
    contexts = (rng.normal(0, 1, (900, 5)) + (learned % 3)[:, None]).astype(np.float32)
    found, distinct = word_log_probabilities(learned, contexts, np.append(learned[:80], np.uint64(999)), contexts[:81])
    assert distinct == len(set(learned.tolist())) and np.isnan(found[-1])
    assert found[:-1] == pytest.approx([one_by_one(learned, contexts.astype(float), w, c) for w, c in zip(learned[:80], contexts, strict=False)], abs=1e-4)


def test_nothing_learned_leaves_every_word_unknown():
    found, distinct = word_log_probabilities(np.zeros(0, np.uint64), np.zeros((0, 5), np.float32), np.ones(2, np.uint64), np.ones((2, 5), np.float32))
    assert distinct == 0 and np.isnan(found).all()


def test_scored_words_may_all_be_unknown():
    learned = np.arange(6, dtype=np.uint64)
    found, distinct = word_log_probabilities(learned, np.ones((6, 5), np.float32), learned + np.uint64(9), np.ones((6, 5), np.float32))
    assert distinct == 6 and np.isnan(found).all()
