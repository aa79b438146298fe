"""Vector best-fit decreasing bin packing, computed on a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are sequences that hold the same lengths. Placing
them in bulk gives exactly the same result as placing chunks one at a time, with time and memory
that depend only on the sequence length and not on the number of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np

from fleetframe.errors import FleetError


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the ``weights`` of the three limits when scoring candidates.

    Chunks attend only to themselves, so a sequence's ``attention`` cost is the sum of their squared
    lengths. The default limit is the cost of one full-length chunk. A lower limit balances the cost
    of training steps, and also reduces the maximum chunk length.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or min(self.weights) < 0:
            raise FleetError(
                "INVALID_CAPACITY", "needs positive limits and no negative weight"
            )

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.limits[-1]))


class Placement(NamedTuple):
    """Assignment of the chunks of one length with ranks in ``[first_rank, end_rank)`` to sequences.

    Consecutive sequences starting at ``first_sequence`` each receive ``per_sequence`` chunks,
    beginning at token offset ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_best_fit(
    counts: Mapping[int, int], capacity: SequenceCapacity
) -> Iterator[Placement]:
    """Pack ``counts[length]`` chunks of each length into sequences, longest first.

    Among the sequences where a chunk fits all three limits, it is assigned to the one that
    minimises the weighted norm of the normalised residual capacity. Ties go to the oldest sequence,
    and a new one is opened if none has room. Each length adds at most two runs of identical
    sequences, so there are at most ``2 * tokens * documents`` placements.
    """
    limits = capacity.limits
    weights = np.array(capacity.weights)
    # Ordered runs of identical sequences. The last run holds the empty ones and is never exhausted.
    boundaries = [0, sum(counts.values()) + 1]
    residuals = limits[np.newaxis].copy()
    for length, count in sorted(counts.items(), reverse=True):
        demand, rank = np.array([length, 1, length**2]), 0
        while rank < count:
            candidates = np.flatnonzero((residuals >= demand).all(axis=1))
            norms = (
                np.square((residuals[candidates] - demand) / limits) * weights
            ).sum(axis=1)
            run = candidates[norms.argmin()]
            # Adding a chunk only improves the best sequence's score, so assign as many as fit.
            per_sequence = min(int((residuals[run] // demand).min()), count - rank)
            start, end = boundaries[run : run + 2]
            n_filled = min(end - start, (count - rank) // per_sequence)
            if start + n_filled < end:
                boundaries.insert(run + 1, start + n_filled)
                residuals = np.insert(residuals, run, residuals[run], axis=0)
            offset = capacity.tokens - int(residuals[run, 0])
            yield Placement(
                length,
                rank,
                rank + n_filled * per_sequence,
                start,
                per_sequence,
                offset,
            )
            residuals[run] -= per_sequence * demand
            rank += n_filled * per_sequence


def index_by_rank(
    placements: Sequence[Placement],
) -> tuple[int, list[tuple[int, Placement]]]:
    """Return a ``stride`` and an index of placements by each ``rank // stride`` bucket they cover.

    Short chunks may fill the gaps of thousands of runs. With this stride, the index has at most
    three entries per placement, and a lookup by rank returns at most three entries on average.
    """
    n_chunks = sum(
        placement.end_rank - placement.first_rank for placement in placements
    )
    stride = -(-n_chunks // len(placements)) if placements else 1
    return stride, [
        (bucket, placement)
        for placement in placements
        for bucket in range(
            placement.first_rank // stride, (placement.end_rank - 1) // stride + 1
        )
    ]
