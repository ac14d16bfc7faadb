"""Linear-chain conditional random fields: probabilities, gradient and best path."""

from __future__ import annotations

import numpy as np

#: Positions of a chain that are multiplied out together.
BLOCK = 64


def chain_probabilities(
    moves: np.ndarray, potentials: np.ndarray, sizes: np.ndarray, ahead: np.ndarray | None = None
) -> np.ndarray:
    """Forward-backward over many chains that lie one after another.

    ``moves`` and ``potentials`` are not logarithms; ``sizes`` are the chains'
    lengths, none 0. Chains are cut into blocks of ``BLOCK`` words. All blocks
    advance together: once to find what each does to any state before it, and
    once more with the state that really comes in. The result is exact.
    ``ahead``, if given, receives each word's share from itself and the rest
    of its chain, without the words before it.
    """
    n_states = len(moves)
    blocks_of = -(-sizes // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks_of)[:-1]])
    n = int(blocks_of.sum())
    chain = np.repeat(np.arange(len(sizes)), blocks_of)
    order = np.arange(n) - first[chain]
    start = (np.cumsum(sizes) - sizes)[chain] + order * BLOCK
    length = np.minimum(sizes[chain] - order * BLOCK, BLOCK)
    at = np.minimum(start[:, None] + np.arange(BLOCK)[None, :], len(potentials) - 1)
    there = np.arange(BLOCK)[None, :] < length[:, None]
    local = potentials[at].astype(np.float64)

    through = np.broadcast_to(np.eye(n_states), (n, n_states, n_states)).copy()
    steps = int(length.max())
    for k in range(steps):
        on = there[:, k]
        step = through[on] @ moves * local[on, k, None, :]
        through[on] = step / step.sum(axis=(1, 2), keepdims=True)

    before = np.empty((n, n_states))
    after = np.empty((n, n_states))
    last = first + blocks_of - 1
    before[first], after[last] = 1.0, 1.0
    for k in range(1, int(blocks_of.max())):
        on = blocks_of > k
        b = first[on] + k
        x = np.einsum("bi,bij->bj", before[b - 1], through[b - 1])
        before[b] = x / x.sum(axis=1, keepdims=True)
        b = last[on] - k
        x = np.einsum("bij,bj->bi", through[b + 1], after[b + 1])
        after[b] = x / x.sum(axis=1, keepdims=True)

    forward = np.empty((n, BLOCK, n_states))
    state = before
    for k in range(steps):
        step = (state @ moves) * local[:, k]
        state = forward[:, k] = step / step.sum(axis=1, keepdims=True)
    state, rest = after, None if ahead is None else np.empty_like(forward)
    for k in range(steps - 1, -1, -1):
        on = there[:, k, None]
        joint = forward[:, k] * state
        forward[:, k] = joint / joint.sum(axis=1, keepdims=True)
        if rest is not None:
            rest[:, k] = local[:, k] * state
        step = (local[:, k] * state) @ moves.T
        state = np.where(on, step / step.sum(axis=1, keepdims=True), state)
    if rest is not None:
        ahead[:] = rest[there]
    return forward[there]


def move_gradient(
    moves: np.ndarray, shares: np.ndarray, ahead: np.ndarray, truth: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Gradient of the chains' log-likelihood for ``moves``, here given as logarithms."""
    inner = np.ones(len(truth), dtype=bool)
    inner[np.cumsum(sizes) - 1] = False
    here = np.flatnonzero(inner)
    onward = np.exp(moves)[None] * ahead[here + 1, None, :]
    change = -(shares[here, :, None] * onward / onward.sum(axis=2, keepdims=True)).sum(axis=0)
    np.add.at(change, (truth[here], truth[here + 1]), 1)
    return change


def best_path(moves: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The most probable states of one chain; both arguments are logarithms."""
    came = np.zeros(scores.shape, dtype=np.int8)
    total = scores[0]
    for k in range(1, len(scores)):
        step = total[:, None] + moves
        came[k] = step.argmax(axis=0)
        total = step.max(axis=0) + scores[k]
    path = [int(total.argmax())]
    for k in range(len(scores) - 1, 0, -1):
        path.append(int(came[k, path[-1]]))
    return np.array(path[::-1])
