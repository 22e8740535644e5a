"""Deficit round-robin (Shreedhar and Varghese, 1995) over queues of tokens."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Scheduler that credits each queue its quantum per round and sends as many whole tokens as the credit allows.

    Unused credit (the deficit) carries over to the next round, and exhausted queues are skipped.
    After `r` rounds a queue has therefore sent `floor(r * quantum)` tokens, capped at its length. The
    state at any output position can thus be computed directly from the queue lengths, so a task can
    derive the exact deficits left by earlier sequences without waiting for the tasks that pack them.
    """

    lengths: np.ndarray
    shares: np.ndarray

    @property
    def quanta(self) -> np.ndarray:
        """Tokens credited to each queue per round. At most one, so no queue lags by more than one token."""
        return self.shares / self.shares.max()

    def sent(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before each output position."""
        full_rounds = np.zeros(len(positions), np.int64)
        for bit in reversed(
            range(int((self.lengths / self.quanta).max() + 1).bit_length())
        ):
            fits = self._after_rounds(full_rounds + (1 << bit)).sum(axis=1) <= positions
            full_rounds += fits.astype(np.int64) << bit
        sent_counts = self._after_rounds(full_rounds)
        increments = self._after_rounds(full_rounds + 1) - sent_counts
        remaining = (positions - sent_counts.sum(axis=1))[:, None] - (
            increments.cumsum(axis=1) - increments
        )
        return sent_counts + np.clip(remaining, 0, increments)

    def _after_rounds(self, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(
            (rounds[:, None] * self.quanta).astype(np.int64), self.lengths
        )
