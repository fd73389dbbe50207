"""Which lengths to put together so that few sequences hold them all.

A configuration is a set of lengths that fits a sequence.  The smallest
number of sequences is a linear program with one variable per configuration
and one constraint per length: enough configurations must hold it.  It is
solved by multiplicative weights.  A knapsack table prices the best
configuration at the current weights; configurations that come close to it
are drawn, and a length that they use too often or too seldom gets less or
more weight in the next round.  The solution is rounded to whole copies that
use no piece twice, and the pieces that this leaves are placed best fit first.

All of this works on the histogram of lengths.  Its size and the number of
configurations depend on the capacity, not on how many pieces there are.
"""

from __future__ import annotations

import numpy as np

DRAWN = 1_000  # configurations drawn per round
ROUNDS = 8
#: Part of the best value that a drawn configuration may lack.
SLACK = 0.003
#: Prices stay this close to the lengths' share of the capacity, at which a full sequence is best.
PRICE_POWER = 0.003


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The best total price of lengths that fit, for each capacity from 0 on."""
    best = np.zeros(capacity + 1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        best[room] = max(best[room - 1], (best[room - lengths[:fitting]] + prices[:fitting]).max())
    return best


def _drawn(lengths: np.ndarray, prices: np.ndarray, shares: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """Configurations whose price is close to the best: positions in ``lengths``, -1 where there is none."""
    best = knapsack(lengths, prices, capacity)
    room, lack = np.full(DRAWN, capacity), np.full(DRAWN, best[capacity] * SLACK)
    open_, columns = np.arange(DRAWN), []
    while len(open_):
        left = room[open_, None] - lengths
        loss = np.where(left >= 0, best[room[open_], None] - prices - best[np.maximum(left, 0)], np.inf)
        chances = np.where(loss <= lack[open_, None] + 1e-12, shares, 0.0)
        if not columns:  # long pieces have to come first to find room
            chances *= np.where(lengths > capacity // 3, 1, 1e-9)
        chances = chances.cumsum(axis=1)
        chosen = (chances <= random.random((len(open_), 1)) * chances[:, -1:]).sum(axis=1)
        some = chances[:, -1] > 0
        open_, chosen, loss = open_[some], chosen[some], loss[some]
        columns.append(np.full(DRAWN, -1))
        columns[-1][open_] = chosen
        lack[open_] -= loss[np.arange(len(open_)), chosen]
        room[open_] -= lengths[chosen]
        open_ = open_[room[open_] >= lengths[0]]
    return np.stack(columns, axis=1)


def _around(values: np.ndarray, lengths: np.ndarray, nearby: int) -> np.ndarray:
    """Sums over similar lengths, as few draws say little about a single one."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[np.searchsorted(lengths, lengths + nearby, side="right")] - sums[np.searchsorted(lengths, lengths - nearby)]


def solve(lengths: np.ndarray, counts: np.ndarray, capacity: int, random: np.random.Generator) -> list[np.ndarray]:
    """Configurations of equal shares that together hold each length about as often as it occurs."""
    weights = np.ones(len(lengths))
    sequences, nearby, kept = (lengths * counts).sum() / capacity, capacity // 64, []
    for step in range(ROUNDS):
        drawn = _drawn(lengths, lengths / capacity * weights**PRICE_POWER, counts * weights, capacity, random)
        held = np.bincount(drawn[drawn >= 0], minlength=len(lengths)) / DRAWN * sequences
        weights *= ((_around(counts, lengths, nearby) + 1e-9) / (_around(held, lengths, nearby) + 1e-9)).clip(0.1, 10)
        weights /= np.exp(np.log(weights).mean())
        np.clip(weights, 1e-3, 1e3, out=weights)
        if step >= ROUNDS // 2:  # the first rounds only find the weights
            kept.extend(drawn)
    return kept


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place lengths, longest first, where the least room is left; sequences that look alike are placed together."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_ if r >= length):
            while left and room >= length and open_.get(room):
                held, copies = open_[room].pop()
                each = min(room // length, left)  # so many go into one sequence
                filled = min(copies, left // each)
                if copies > filled:
                    open_[room].append((held, copies - filled))
                open_.setdefault(room - each * length, []).append((held + (length,) * each, filled))
                left -= filled * each
        each = capacity // length
        for copies, size in ((left // each, each), (1, left % each)):
            if copies and size:
                open_.setdefault(capacity - size * length, []).append(((length,) * size, copies))
    return [group for groups in open_.values() for group in groups]


def configurations(counts: np.ndarray, capacity: int, seed: int = 0) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences); ``counts[n]`` pieces have length n."""
    left, out = counts.astype(np.int64), []
    lengths = np.flatnonzero(left)
    if not len(lengths):
        return out
    found = solve(lengths, left[lengths].astype(float), capacity, np.random.default_rng(seed))
    share = (lengths * left[lengths]).sum() / capacity / len(found)
    copies = np.diff(np.floor(np.arange(len(found) + 1) * share + 1e-9)).astype(np.int64)
    for drawn, wanted in zip(found, copies.tolist(), strict=True):
        held, times = np.unique(lengths[drawn[drawn >= 0]], return_counts=True)
        if whole := min(wanted, int((left[held] // times).min())):
            left[held] -= whole * times
            out.append((tuple(np.repeat(held, times).tolist()), whole))
    return out + best_fit(left, capacity)
