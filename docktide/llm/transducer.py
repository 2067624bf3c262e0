"""Vectorized SentencePiece encoding with weighted finite-state transducers.

Each text is composed with the normaliser and then with the lexicon, whose arcs map characters to pieces or fall back
to bytes. The encoding is the shortest path through the resulting lattice in the tropical (min-plus) semiring. A
piece's weight is its negated score, which is sufficient for a unigram model.

A BPE model is defined by its merges, so the unconstrained shortest path can give a different segmentation. A sequence
of pieces is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own characters
(Berglund et al., 2024). BPE models therefore compose in a third automaton, whose state is the previous piece and whose
transitions allow only those pairs.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from docktide.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_CODE_POINT_BITS = 21
_FALLBACK = -1
_FALLBACK_PENALTY = 10.0
_MIN_LAYER_ARCS = 100
_MEMO_SLOTS = 2_097_143


@dataclass(frozen=True)
class Trie:
    """A deterministic automaton for a set of strings. Arc ``n`` of ``arcs`` leads to state ``n + 1``."""

    arcs: pd.Index
    labels: np.ndarray

    @classmethod
    def compile(cls, labels: Mapping[str, int]) -> Self:
        arcs, final_labels = {}, {}
        for string, label in labels.items():
            state = 0
            for character in string:
                state = arcs.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(arcs) + 1
                )
            final_labels[state] = label
        state_labels = np.array(
            [final_labels.get(state, -1) for state in range(len(arcs) + 1)], np.int32
        )
        return cls(pd.Index(list(arcs), np.int64), state_labels)

    def matches(self, strings: Ragged) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield the start offsets, length and labels of all matches, for each match length from 1 upwards."""
        can_extend = np.ones(len(strings.values) + 1, bool)
        can_extend[strings.bounds] = False
        starts = np.arange(len(strings.values))
        states = 0
        length = 0
        while len(starts):
            states = (
                self.arcs.get_indexer(
                    states << _CODE_POINT_BITS
                    | strings.values[starts + length].astype(int)
                )
                + 1
            )
            labels, length = self.labels[states], length + 1
            accepted = np.flatnonzero(labels >= 0)
            active = np.flatnonzero((states > 0) & can_extend[starts + length])
            yield starts[accepted], length, labels[accepted]
            starts, states = starts[active], states[active]


@dataclass(frozen=True)
class Normaliser:
    """Applies rewrite rules to leftmost-longest matches, normalises spaces and replaces them with ``WORD_MARK``."""

    rules: Trie
    replacements: Ragged
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def compile(
        cls, rules: Mapping[str, str], adds_prefix: bool, squeezes_spaces: bool
    ) -> Self:
        replacements = Ragged.of_code_points(pa.array(rules.values(), pa.string()))
        rule_trie = Trie.compile(
            {pattern: rule_id for rule_id, pattern in enumerate(rules)}
        )
        return cls(rule_trie, replacements, adds_prefix, squeezes_spaces)

    def apply(self, texts: Ragged) -> Ragged:
        has_input = texts.lengths > 0
        if len(self.replacements):
            texts = self._rewritten(texts)
        if self.squeezes_spaces:
            after_space = np.append(True, texts.values == ord(" "))
            after_space[texts.starts] = True
            texts = texts.where((texts.values != ord(" ")) | ~after_space[:-1])
        if self.adds_prefix:
            prefixed = np.insert(texts.values, texts.starts[has_input], ord(" "))
            texts = Ragged(prefixed, texts.bounds + lengths_to_bounds(has_input))
        texts = Ragged(
            np.where(texts.values == ord(" "), np.uint32(ord(WORD_MARK)), texts.values),
            texts.bounds,
        )
        if self.squeezes_spaces:
            non_space_cumsum = lengths_to_bounds(texts.values != ord(WORD_MARK))
            texts = texts.where(
                non_space_cumsum[:-1]
                < np.repeat(non_space_cumsum[texts.ends], texts.lengths)
            )
        return texts

    def _rewritten(self, texts: Ragged) -> Ragged:
        n_chars = len(texts.values)
        match_lengths = np.ones(n_chars, int)
        starts = np.arange(n_chars)
        lengths = np.ones(n_chars, int)
        for pos, length, rule_ids in self.rules.matches(texts):
            match_lengths[pos], starts[pos] = (
                length,
                n_chars + self.replacements.starts[rule_ids],
            )
            lengths[pos] = self.replacements.lengths[rule_ids]
        for pos in np.flatnonzero(match_lengths > 1):
            match_tail = slice(pos + 1, pos + match_lengths[pos])
            match_lengths[match_tail] = lengths[match_tail] = 0
        sources = Ragged(
            np.concatenate([texts.values, self.replacements.values]), texts.bounds
        )
        return sources.cut(starts, lengths).joined(texts.bounds)


@dataclass(frozen=True)
class MergeConstraint:
    """Determines which pieces may be adjacent in a BPE encoding. Transitions are computed lazily.

    Each piece has a merge history starting at ``first_step``. A step records its ``leftmost`` and ``rightmost``
    symbols and the cost of the next merge. ``joins`` indexes all mergeable symbol pairs.
    """

    first_step: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_cost: np.ndarray
    joins: pd.Index
    join_cost: np.ndarray
    reachable: np.ndarray

    @classmethod
    def compile(cls, pieces: Mapping[str, int], costs: Sequence[float]) -> Self:
        if not all(character in pieces for piece in pieces for character in piece):
            raise ValueError("every character of a BPE piece must be a piece")
        first_step = np.zeros(len(costs), int)
        reachable = np.zeros(len(costs), bool)
        steps = []
        merge_costs = {}
        for piece, piece_id in pieces.items():
            first_step[piece_id], symbols, cost = len(steps), list(piece), 0.0
            while cost < np.inf:
                merges = [
                    (costs[pieces[a + b]], i)
                    for i, (a, b) in enumerate(pairwise(symbols))
                    if a + b in pieces
                ]
                cost, pos = min(merges, default=(np.inf, 0))
                steps.append((pieces[symbols[0]], pieces[symbols[-1]], cost))
                reachable[piece_id] = len(symbols) == 1
                symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
            for split in range(1, len(piece)):
                if piece[:split] in pieces and piece[split:] in pieces:
                    merge_costs[
                        pieces[piece[:split]] * len(costs) + pieces[piece[split:]]
                    ] = costs[piece_id]
        leftmost, rightmost, next_cost = map(np.array, zip(*steps, strict=True))
        join_cost = np.array([*merge_costs.values(), np.inf])
        return cls(
            first_step,
            leftmost,
            rightmost,
            next_cost,
            pd.Index(list(merge_costs), np.int64),
            join_cost,
            reachable,
        )

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``right`` may follow the corresponding piece in ``left``."""
        pair_keys = left.astype(np.int64) * len(self.first_step) + right
        slots = pair_keys % _MEMO_SLOTS
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        self._memo[slots[misses]] = entries[misses] = pair_keys[
            misses
        ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache: each slot holds the last pair that hashed to it, with the result in the lowest bit."""
        return np.full(_MEMO_SLOTS, -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories and return True where no merge across the piece boundary takes priority."""
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.first_step[left]
        right = self.first_step[right]
        while len(pending):
            boundary_keys = (
                self.rightmost[left] * len(self.first_step) + self.leftmost[right]
            )
            boundary_cost = self.join_cost[self.joins.get_indexer(boundary_keys)]
            left_cost = self.next_cost[left]
            right_cost = self.next_cost[right]
            boundary_first = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            left_first = left_cost <= right_cost
            allowed[pending[boundary_first]] = False
            active = ~boundary_first & (np.minimum(left_cost, right_cost) < np.inf)
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return allowed


@dataclass(frozen=True)
class Lexicon:
    """A transducer from normalised characters to token ids. The last entry of ``weights`` is for byte-fallback arcs."""

    pieces: Trie
    weights: np.ndarray
    byte_ids: np.ndarray
    inner_pairs: np.ndarray
    constraint: MergeConstraint | None

    @classmethod
    def compile(
        cls,
        pieces: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ) -> Self:
        costs = [-score for score in scores]
        constraint = MergeConstraint.compile(pieces, costs) if is_bpe else None
        reachable_pieces = {
            piece: piece_id
            for piece, piece_id in pieces.items()
            if not is_bpe or constraint.reachable[piece_id]
        }
        fallback_cost = (
            max(costs[piece_id] for piece_id in pieces.values()) + _FALLBACK_PENALTY
        )
        bigrams = {pair for piece in pieces for pair in pairwise(map(ord, piece))}
        inner_pairs = np.array(sorted(bigrams), int).reshape(-1, 2)
        weights = np.array([*costs, fallback_cost])
        return cls(
            Trie.compile(reachable_pieces),
            weights,
            np.array(byte_ids, np.int32),
            inner_pairs,
            constraint,
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids along each text's shortest path.

        Two characters that are never adjacent within a piece force a token boundary. Texts are split at these
        boundaries and the segments are deduplicated, so each distinct segment is encoded once.
        """
        alphabet_idx, adjacency = self._adjacency
        char_idx = alphabet_idx.take(texts.values)
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = ~adjacency.take(
            char_idx[:-1] * len(adjacency) + char_idx[1:]
        )
        is_boundary[texts.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments, inverse_idx = Ragged(texts.values, segment_bounds).distinct()
        ids = self._spelled_out(segments, self._shortest_paths(segments))
        return ids.take(inverse_idx).joined(
            np.searchsorted(segment_bounds, texts.bounds)
        )

    @cached_property
    def _adjacency(self) -> tuple[np.ndarray, np.ndarray]:
        """A lookup from code point to alphabet index, and a matrix of the index pairs that are adjacent in any piece."""
        alphabet = np.unique(self.inner_pairs)
        alphabet_idx = np.zeros(1 << _CODE_POINT_BITS, np.int32)
        alphabet_idx[alphabet] = np.arange(1, len(alphabet) + 1)
        adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
        adjacency[*alphabet_idx[self.inner_pairs.T]] = True
        return alphabet_idx, adjacency

    def _lattice(self, segments: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice arcs as three rows (``source, target, label``) and the number of arcs in each layer.

        State ``n`` is the position after character ``n``, and all segments start from state -1. Layer ``k`` holds the
        arcs that end after the ``k``-th character of any segment, so it depends only on earlier layers.
        """
        offsets = concat_ranges(np.zeros(len(segments), int), segments.lengths)
        arcs = list(self.pieces.matches(segments))
        needs_fallback = np.ones(len(offsets), bool)
        for starts, _, _ in arcs[:1]:
            needs_fallback[starts] = False
        # Keep arcs ordered by length so that ties resolve to the longest arc, which comes last.
        arcs.insert(
            0,
            (
                np.flatnonzero(needs_fallback),
                1,
                np.full(needs_fallback.sum(), _FALLBACK),
            ),
        )
        sources = np.concatenate(
            [np.where(offsets[starts], starts - 1, -1) for starts, _, _ in arcs],
            dtype=np.int32,
        )
        targets = np.concatenate(
            [starts + (length - 1) for starts, length, _ in arcs], dtype=np.int32
        )
        labels = np.concatenate([labels for _, _, labels in arcs], dtype=np.int32)
        layers = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))[targets]
        order = np.argsort(layers, kind="stable")
        return np.stack([sources[order], targets[order], labels[order]]), np.bincount(
            layers
        )

    def _shortest_paths(self, segments: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the states on the shortest paths in ascending order, and the labels of their incoming arcs."""
        arcs, layer_sizes = self._lattice(segments)
        n_vectorized_layers = (
            np.flatnonzero(layer_sizes >= _MIN_LAYER_ARCS).max(initial=-1) + 1
        )
        *layers, remaining_arcs = np.split(
            arcs, np.cumsum(layer_sizes[:n_vectorized_layers]), axis=1
        )
        search = _ShortestPathSearch(
            len(segments.values), self.weights, self.constraint
        )
        for layer in layers:
            search.relax_layer(*layer.astype(int))
        search.relax_in_turn(*remaining_arcs)
        return search.paths_to(segments.ends - 1)

    def _spelled_out(
        self, segments: Ragged, paths: tuple[np.ndarray, np.ndarray]
    ) -> Ragged:
        """Convert paths to token ids, expanding each fallback arc to one id per UTF-8 byte of its character."""
        states, labels = paths
        is_fallback = labels == _FALLBACK
        ids_per_arc = np.ones(len(labels), int)
        fallback_chars = segments.values[states[is_fallback]]
        ids_per_arc[is_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], fallback_chars, "right"
        )
        ids = np.repeat(labels, ids_per_arc)
        ids[ids == _FALLBACK] = self.byte_ids[
            np.frombuffer(str(fallback_chars, "utf-32-le").encode(), np.uint8)
        ]
        return Ragged(
            ids,
            lengths_to_bounds(ids_per_arc)[np.searchsorted(states, segments.bounds)],
        )


class _ShortestPathSearch:
    """Viterbi search that tracks each state's best ``distance``, ``previous`` state and incoming arc ``label``.

    One label per state is enough for the merge constraint because every prefix has a unique BPE encoding.
    """

    def __init__(
        self, characters: int, weights: np.ndarray, constraint: MergeConstraint | None
    ) -> None:
        self.weights = weights
        self.constraint = constraint
        self.distance = np.append(np.full(characters, np.inf), 0)
        self.previous = np.full(characters + 1, -1)
        self.label = np.full(characters + 1, _FALLBACK, np.int32)

    def relax_layer(
        self, sources: np.ndarray, targets: np.ndarray, labels: np.ndarray
    ) -> None:
        """Relax a layer of independent arcs in one vectorized step."""
        new_distances = self.distance[sources] + self._costs(
            self.label[sources], labels
        )
        np.minimum.at(self.distance, targets, new_distances)
        best = np.flatnonzero(new_distances == self.distance[targets])
        self.previous[targets[best]], self.label[targets[best]] = (
            sources[best],
            labels[best],
        )

    def relax_in_turn(
        self, sources: np.ndarray, targets: np.ndarray, labels: np.ndarray
    ) -> None:
        """Relax arcs sequentially, which is faster when only a few very long segments remain."""
        arc_cost = cache(
            lambda prev_label, label: self._costs(
                np.array([prev_label]), np.array([label])
            ).item()
        )
        distance = self.distance.data
        previous = self.previous.data
        last_label = self.label.data
        for source, target, label in zip(
            sources.data, targets.data, labels.data, strict=True
        ):
            new_distance = distance[source] + arc_cost(last_label[source], label)
            if new_distance <= distance[target]:
                distance[target], previous[target], last_label[target] = (
                    new_distance,
                    source,
                    label,
                )

    def paths_to(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        on_path = np.zeros(len(self.previous), bool)
        while len(ends):
            on_path[ends] = True
            ends = self.previous[ends]
            ends = ends[ends >= 0]
        return np.flatnonzero(on_path), self.label[on_path]

    def _costs(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        costs = self.weights[labels]
        if self.constraint:
            pair_idx = np.flatnonzero(
                (prev_labels != _FALLBACK) & (labels != _FALLBACK)
            )
            costs[
                pair_idx[
                    ~self.constraint.allows(prev_labels[pair_idx], labels[pair_idx])
                ]
            ] = np.inf
        return costs
