"""A linear-chain conditional random field in numpy.

Sequences hold one list of feature names per position.  Training follows the
gradient of the log-likelihood from the forward-backward sums; decoding runs
Viterbi over all sequences at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Features = Sequence[Sequence[str]]


class Chain(NamedTuple):
    tags: list[str]
    features: dict[str, int]
    emission: np.ndarray  # feature by tag
    transition: np.ndarray  # tag by next tag; the last row starts a sequence


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def decode(chain: Chain, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The most probable tag numbers of sequences laid end to end; ties go to the tag listed first.

    ``scores`` holds the emission scores, position by tag.  All sequences take
    each step together, the longest first, so those that ended drop off.
    """
    if not len(scores):
        return np.empty(0, np.int8)
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    step = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    running = np.bincount(step)
    first = np.cumsum(running) - running
    place = first[step] + np.repeat(rank, lengths)
    by_step = np.empty_like(scores)
    by_step[place] = scores

    back, tags = np.empty(scores.shape, np.int8), np.empty(len(scores), np.int8)
    moves = np.ascontiguousarray(chain.transition[:-1].T)
    best = by_step[: running[0]] + chain.transition[-1]
    for a, n, before in zip(first[1:].tolist(), running[1:].tolist(), first.tolist()):
        tags[before + n : a] = best[n:].argmax(axis=1)
        ways = best[:n, None, :] + moves
        back[a : a + n] = ways.argmax(axis=2)
        best = ways.max(axis=2) + by_step[a : a + n]
    tags[first[-1] :] = best.argmax(axis=1)
    for t in range(len(first) - 1, 0, -1):
        a, n = first[t], running[t]
        tags[first[t - 1] : first[t - 1] + n] = back[np.arange(a, a + n), tags[a : a + n]]
    return tags[place]


def _gradient(chain: Chain, scores: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected counts, for the tags of each position and for transitions."""
    n, k = scores.shape
    forward, backward = np.empty((n, k)), np.zeros((n, k))
    forward[0] = scores[0] + chain.transition[-1]
    step = chain.transition[:-1]
    for t in range(1, n):
        forward[t] = _logsumexp(forward[t - 1][:, None] + step, 0) + scores[t]
    for t in range(n - 2, -1, -1):
        backward[t] = _logsumexp(step + scores[t + 1] + backward[t + 1], 1)
    total = _logsumexp(forward[-1], 0)
    tags = -np.exp(forward + backward - total)
    moves = np.zeros_like(chain.transition)
    moves[-1] = tags[0]
    for t in range(1, n):
        moves[:-1] -= np.exp(forward[t - 1][:, None] + step + scores[t] + backward[t] - total)
    tags[np.arange(n), gold] += 1
    moves[-1, gold[0]] += 1
    np.add.at(moves, (gold[:-1], gold[1:]), 1)
    return tags, moves


def train(sequences: Sequence[Features], tags: Sequence[Sequence[str]], rounds: int = 60, decay: float = 0.1) -> Chain:
    """Fit a chain to labelled sequences by adaptive gradient steps; the same table gives the same chain."""
    names = sorted({t for ts in tags for t in ts})
    features = {f: i for i, f in enumerate(sorted({f for s in sequences for fs in s for f in fs}))}
    chain = Chain(names, features, np.zeros((len(features), len(names))), np.zeros((len(names) + 1, len(names))))
    gold = [np.array([names.index(t) for t in ts]) for ts in tags]
    # All features of all positions end to end, and where each position and each feature has its own.
    positions = [fs for s in sequences for fs in s]
    numbers = np.array([features[f] for fs in positions for f in fs])
    counts = np.array([len(fs) for fs in positions])
    starts = np.cumsum(counts) - counts
    by_feature = np.argsort(numbers, kind="stable")
    firsts = np.searchsorted(numbers[by_feature], np.arange(len(features)))
    holder = np.repeat(np.arange(len(positions)), counts)[by_feature]
    ends = np.cumsum([len(s) for s in sequences])[:-1]
    squares = [np.full_like(chain.emission, 1e-6), np.full_like(chain.transition, 1e-6)]
    for _ in range(rounds):
        scores = np.split(np.add.reduceat(chain.emission[numbers], starts), ends)
        by_tag, moves = zip(*(_gradient(chain, s, known) for s, known in zip(scores, gold, strict=True)))
        emission = np.add.reduceat(np.concatenate(by_tag)[holder], firsts) - decay * chain.emission
        transition = np.sum(moves, axis=0) - decay * chain.transition
        for weights, step, square in zip((chain.emission, chain.transition), (emission, transition), squares, strict=True):
            square += step**2
            weights += 0.5 * step / np.sqrt(square)
    return chain
