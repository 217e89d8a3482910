"""A two-state linear-chain conditional random field over long runs of tokens."""

from __future__ import annotations

import numpy as np


class Chain:
    """Tokens are clean (0) or marked (1).

    ``emission`` weighs a token's features towards state 1, ``move[i, j]`` scores state j after
    state i, and ``start[j]`` scores the state of a document's first token.
    """

    def __init__(self, n_features: int):
        self.emission, self.move, self.start = np.zeros(n_features), np.zeros((2, 2)), np.zeros(2)

    def _steps(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Potentials ``[previous state, state, token]``; a first token ignores what precedes it."""
        mark = np.exp(np.clip(x @ self.emission, -30, 30))
        steps = np.empty((2, 2, len(x)))
        for i in (0, 1):
            for j in (0, 1):
                steps[i, j] = np.where(first, np.exp(self.start[j]), np.exp(self.move[i, j])) * (mark if j else 1)
        return steps / steps.sum(axis=(0, 1))

    def messages(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Potentials, and normalised forward and backward messages ``[state, token]``.

        The documents are one chain, cut into equal lanes. All lanes advance together, first to
        learn what each does to a message, then with the messages that enter them.
        """
        n = len(x)
        length = max(1, int(np.sqrt(n)))
        lanes = -(-n // length)
        steps = np.zeros((2, 2, lanes * length))
        steps[0, 0, n:] = steps[1, 1, n:] = 1
        steps[:, :, :n] = self._steps(x, first)
        steps = np.ascontiguousarray(steps.reshape(2, 2, lanes, length).transpose(3, 0, 1, 2))
        whole = np.zeros((2, 2, lanes))
        whole[0, 0] = whole[1, 1] = 1
        for step in steps:
            whole = whole[:, :1] * step[0] + whole[:, 1:] * step[1]
            whole /= whole.sum(axis=(0, 1))
        enter, leave = np.full((2, lanes), 0.5), np.full((2, lanes), 0.5)
        for k in range(1, lanes):
            into = enter[:, k - 1] @ whole[:, :, k - 1]
            enter[:, k] = into / into.sum()
            back = whole[:, :, lanes - k] @ leave[:, lanes - k]
            leave[:, lanes - k - 1] = back / back.sum()
        ahead, behind = np.empty((length, 2, lanes)), np.empty((length, 2, lanes))
        for i, step in enumerate(steps):
            enter = enter[0] * step[0] + enter[1] * step[1]
            enter /= enter.sum(axis=0)
            ahead[i] = enter
        for i in range(length - 1, -1, -1):
            behind[i] = leave
            leave = steps[i][:, 0] * leave[0] + steps[i][:, 1] * leave[1]
            leave /= leave.sum(axis=0)
        flat = lambda m: m.transpose(*range(1, m.ndim), 0).reshape(*m.shape[1:-1], -1)[..., :n]
        return flat(steps), flat(ahead), flat(behind)

    def marginals(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of state 1 for every token, given all of its document."""
        if not len(x):
            return np.zeros(0)
        _, ahead, behind = self.messages(x, first)
        both = ahead * behind
        return both[1] / both.sum(axis=0)

    def fit(self, x: np.ndarray, first: np.ndarray, states: np.ndarray, rounds: int = 150, ridge: float = 1e-4) -> Chain:
        """Maximise the mean conditional log-likelihood of ``states`` by Adam steps."""
        n = len(x)
        if not n:
            return self
        inner = np.flatnonzero(~first)
        seen = np.bincount(2 * states[inner - 1] + states[inner], minlength=4).reshape(2, 2)
        seen_start = np.bincount(states[first], minlength=2)
        theta = np.zeros(len(self.emission) + 6)
        pace, spread = np.zeros_like(theta), np.zeros_like(theta)
        for t in range(1, rounds + 1):
            steps, ahead, behind = self.messages(x, first)
            before = np.concatenate((np.full((2, 1), 0.5), ahead[:, :-1]), axis=1)
            pair = before[:, None] * steps * behind
            pair /= pair.sum(axis=(0, 1))
            slope = np.concatenate(
                (
                    x.T @ (states - pair[:, 1].sum(axis=0)),
                    (seen - pair[:, :, inner].sum(axis=2)).ravel(),
                    seen_start - pair[:, :, first].sum(axis=(0, 2)),
                )
            ) / n - ridge * theta
            pace, spread = 0.9 * pace + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            theta += 0.3 * (pace / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
            self.emission, self.move, self.start = theta[:-6], theta[-6:-2].reshape(2, 2), theta[-2:]
        return self
