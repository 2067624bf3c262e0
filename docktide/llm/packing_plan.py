"""Plan a bin packing from a length histogram, using the linear grouping of de la Vega and Lueker (1981).

Sequences with identical contents are stored as one entry with a count, so the plan's size depends on the sequence
capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple, Self

import numpy as np

_TOLERANCE = 1e-7

# Simplex stopping criteria: the relative gap to the fractional optimum, and the pivot limit per size.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 100


class Layout(NamedTuple):
    """A count of ``sequences`` with the same ``free`` capacity and ``contents``, given as (length, count) pairs."""

    free: int
    contents: tuple[tuple[int, int], ...]
    sequences: int

    def adding(self, length: int, per_sequence: int, n_sequences: int) -> Self:
        """Return a layout for ``n_sequences`` sequences, each with ``per_sequence`` more pieces of ``length``."""
        return type(self)(
            self.free - length * per_sequence,
            (*self.contents, (length, per_sequence)),
            n_sequences,
        )


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 256,
    small_share: float = 0.125,
) -> list[Layout]:
    """Plan layouts that together hold exactly ``histogram[length]`` pieces of each length.

    Pieces longer than ``small_share`` of the capacity are split into ``groups`` equal-count groups and rounded up to
    their group's maximum length, which leaves few enough sizes to optimise their configurations. Actual pieces then
    replace the rounded ones, and the remaining pieces are packed with best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    large_counts = Counter(
        {
            length: n
            for length, n in histogram.items()
            if small_share * capacity < length < capacity
        }
    )
    other_counts = Counter(histogram) - large_counts
    layouts = []
    for configuration, n_sequences in sorted(
        _solve_cutting_stock(_round_up_lengths(large_counts, groups), capacity),
        reverse=True,
    ):
        layouts += _fill_configuration(
            configuration, n_sequences, large_counts, capacity
        )
    layouts.sort()
    for length, n_pieces in sorted((large_counts + other_counts).items(), reverse=True):
        _pack_best_fit(layouts, length, n_pieces, capacity)
    return layouts


def _round_up_lengths(histogram: Mapping[int, int], groups: int) -> Counter:
    """Round lengths up to their group's maximum and return the piece count per rounded size, longest first."""
    pieces_per_group = -(-sum(histogram.values()) // groups)
    rounded_counts = Counter()
    size = None
    free_slots = 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces:
            if not free_slots:
                size, free_slots = length, pieces_per_group
            n_assigned = min(n_pieces, free_slots)
            rounded_counts[size] += n_assigned
            n_pieces = n_pieces - n_assigned
            free_slots = free_slots - n_assigned
    return rounded_counts


def _solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each configuration (sizes that fit in one sequence) with the number of sequences that use it.

    Solves the linear program of Gilmore and Gomory (1961) with the revised simplex method. Every basis is feasible,
    and rounding the solution down leaves fewer sequences to fill than there are sizes.
    """
    if not demand:
        return
    sizes = np.array(list(demand))
    demand_vector = np.array(list(demand.values()), float)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal-count groups make many pivots degenerate, so perturb the demands to prevent cycling.
    demand_vector *= 1 + np.random.default_rng(0).uniform(0, 1e-5, len(sizes))
    columns = np.zeros((1, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        column_values = _matvec(columns, dual_prices)
        if column_values.max() <= 1 + _OPTIMALITY_GAP:
            columns = _solve_knapsack(sizes, dual_prices, capacity)
            column_values = _matvec(columns, dual_prices)
            if column_values.max() <= 1 + _OPTIMALITY_GAP:
                break
        _pivot(basis, basis_inverse, demand_vector, columns[column_values.argmax()])
    for size_counts, n_sequences in zip(
        basis, np.floor(_matvec(basis_inverse, demand_vector)), strict=True
    ):
        if n_sequences > 0:
            yield np.repeat(sizes, size_counts).tolist(), int(n_sequences)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack. Row ``i`` has the counts of the best configuration that includes ``sizes[i]``."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    for block_start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        remaining = capacities[:, None] - sizes
        candidates = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities], last_item[capacities] = np.maximum(
            candidates.max(axis=1), 0
        ), candidates.argmax(axis=1)
    columns = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_value[capacities] > 0)):
        items = last_item[capacities[active]]
        columns[active, items] += 1
        capacities[active] -= sizes[items]
    return columns


def _pivot(
    basis: np.ndarray,
    basis_inverse: np.ndarray,
    demand_vector: np.ndarray,
    column: np.ndarray,
) -> None:
    direction = _matvec(basis_inverse, column)
    candidates = np.flatnonzero(direction > _TOLERANCE)
    leaving = candidates[
        (
            _matvec(basis_inverse, demand_vector)[candidates] / direction[candidates]
        ).argmin()
    ]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    changed_rows = np.flatnonzero(direction)
    basis_inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
    basis_inverse[leaving], basis[leaving] = pivot_row, column


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ vector`` without OpenBLAS, whose thread pool can deadlock after the process forks a JVM."""
    return np.einsum("ij,j->i", matrix, vector)


def _fill_configuration(
    configuration: list[int], n_sequences: int, unassigned: Counter, capacity: int
) -> list[Layout]:
    """Fill up to ``n_sequences`` sequences of a configuration with actual pieces, removing them from ``unassigned``."""
    layouts = []
    while n_sequences and (
        selected := _select_piece_lengths(configuration, unassigned, capacity)
    ):
        n_copies = min(
            n_sequences,
            *(
                unassigned[length] // per_sequence
                for length, per_sequence in selected.items()
            ),
        )
        unassigned.subtract(
            {
                length: per_sequence * n_copies
                for length, per_sequence in selected.items()
            }
        )
        layouts.append(
            Layout(
                capacity - sum(selected.elements()), tuple(selected.items()), n_copies
            )
        )
        n_sequences -= n_copies
    return layouts


def _select_piece_lengths(
    configuration: list[int], unassigned: Counter, capacity: int
) -> Counter:
    """Select the longest piece that fits each slot of one sequence, reserving the rounded sizes of later slots.

    This reclaims the capacity lost to rounding at no cost to other sequences: if a piece is taken from a longer
    group, the displaced piece fits the vacated slot. Capacity left after the last slot is filled the same way.
    """
    selected, free = Counter(), capacity
    for slot in count(1):
        max_length = free - sum(configuration[slot:])
        if length := next(
            (
                length
                for length in range(max_length, 0, -1)
                if unassigned[length] > selected[length]
            ),
            None,
        ):
            selected[length] += 1
            free -= length
        elif slot >= len(configuration):
            return selected


def _pack_best_fit(
    layouts: list[Layout], length: int, n_pieces: int, capacity: int
) -> None:
    """Add each piece to the fullest sequence it fits, or a new one. Updates ``layouts`` in place, keeping it sorted."""
    while n_pieces:
        best_index = bisect_left(layouts, length, key=lambda layout: layout.free)
        layout = (
            layouts.pop(best_index)
            if best_index < len(layouts)
            else Layout(capacity, (), n_pieces)
        )
        per_sequence = min(layout.free // length, n_pieces)
        n_sequences = min(layout.sequences, n_pieces // per_sequence)
        insort(layouts, layout.adding(length, per_sequence, n_sequences))
        if layout.contents and n_sequences < layout.sequences:
            insort(layouts, layout._replace(sequences=layout.sequences - n_sequences))
        n_pieces -= per_sequence * n_sequences
