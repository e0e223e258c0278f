"""Deficit round-robin scheduling over token queues, resumable by any task at any round.

In each round, every non-empty queue is credited its quantum, a weighted share of one window. It sends as many
whole tokens as its credit covers and carries the remainder, its deficit, into the next round. When a queue is
exhausted, the window is redistributed among the remaining queues, which keep their deficits. Credit grows
linearly in the phase between two such events, so a task only needs the state at the start of each phase to
compute the exact deficits carried over from earlier windows and partitions.
"""

from collections.abc import Sequence

import numpy as np

from plumbline.llm.batches import expand_ranges

# Credit uses fixed-point integer arithmetic, with this many units per token.
CREDIT_PER_TOKEN = 2**16


class DeficitRoundRobin:
    """A schedule for interleaving queues of known lengths into a single token stream."""

    def __init__(self, lengths: Sequence[int], weights: Sequence[float], window: int):
        self._lengths = np.array(lengths, np.int64)
        weights = np.array(weights, float)
        sent = np.zeros_like(self._lengths)
        deficit = np.zeros_like(self._lengths)
        first_round = 0
        phases = []
        while (is_active := sent < self._lengths).any():
            quantum = compute_quanta(weights * is_active, window)
            phases.append((first_round, sent, deficit, quantum))
            credit_needed = (self._lengths - sent) * CREDIT_PER_TOKEN - deficit
            num_rounds = _ceil_divide(
                credit_needed[is_active], quantum[is_active]
            ).min()
            token_budget, deficit = np.divmod(
                deficit + num_rounds * quantum, CREDIT_PER_TOKEN
            )
            sent = np.minimum(sent + token_budget, self._lengths)
            first_round = first_round + num_rounds
        self._first_round, self._sent, self._deficit, self._quantum = (
            np.array([phase[field] for phase in phases]) for field in range(4)
        )

    def turns(
        self, queue: int, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split non-empty token ranges of one queue at its turn boundaries.

        Returns, in order, each segment's input range index, its offset in the merged stream and its length.
        """
        # A queue whose quantum is below one token skips rounds, so enumerating its tokens is cheaper than its rounds.
        first_rounds = self._round_of(queue, starts)
        last_rounds = self._round_of(queue, stops - 1)
        if (last_rounds - first_rounds).sum() <= (stops - starts).sum():
            range_ids, rounds = expand_ranges(first_rounds, last_rounds + 1)
        else:
            range_ids, token_offsets = expand_ranges(starts, stops)
            range_ids, rounds = np.unique(
                [range_ids, self._round_of(queue, token_offsets)], axis=1
            )
        queue_slice = slice(queue, queue + 1)
        turn_start = self._sent_before(rounds, queue_slice)
        turn_stop = self._sent_before(rounds + 1, queue_slice)
        begin = np.maximum(turn_start, starts[range_ids])
        end = np.minimum(turn_stop, stops[range_ids])
        sent_by_others = self._sent_before(
            rounds + 1, slice(queue)
        ) + self._sent_before(rounds, slice(queue + 1, None))
        non_empty = end > begin
        return (
            range_ids[non_empty],
            (sent_by_others + begin)[non_empty],
            (end - begin)[non_empty],
        )

    def _round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which the queue sends the token at each offset."""
        phase = np.searchsorted(self._sent[:, queue], token_offsets, "right") - 1
        credit_needed = (
            token_offsets + 1 - self._sent[phase, queue]
        ) * CREDIT_PER_TOKEN - self._deficit[phase, queue]
        return (
            self._first_round[phase]
            + _ceil_divide(credit_needed, self._quantum[phase, queue])
            - 1
        )

    def _sent_before(self, rounds: np.ndarray, queues: slice) -> np.ndarray:
        """Return the total number of tokens sent by `queues` before each round."""
        phase = np.searchsorted(self._first_round, rounds, "right") - 1
        elapsed_rounds = rounds - self._first_round[phase]
        total = np.zeros(len(rounds), np.int64)
        for queue in range(len(self._lengths))[queues]:
            credit = (
                self._deficit[phase, queue]
                + elapsed_rounds * self._quantum[phase, queue]
            )
            total += np.minimum(
                self._sent[phase, queue] + credit // CREDIT_PER_TOKEN,
                self._lengths[queue],
            )
        return total


def compute_quanta(weights: np.ndarray, window: int) -> np.ndarray:
    """Allocate one window's credit by weight, rounding up so that no queue with a positive weight is starved."""
    return np.ceil(weights / weights.sum() * window * CREDIT_PER_TOKEN).astype(np.int64)


def _ceil_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return -(-dividend // divisor)
