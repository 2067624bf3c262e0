"""Match many glob patterns at once with the bit-parallel Shift-And automaton of Baeza-Yates and Gonnet.

A pattern must match the entire string. ``**`` matches any sequence of characters, ``*`` any sequence without ``/``,
``?`` one character except ``/``, ``[a-z]`` one character in the set, and ``[!a-z]`` one character outside the set
except ``/``. A backslash escapes the next character.
"""

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from docktide.llm.ragged import Ragged

_TOKEN = re.compile(r"\*+|\[!?[^]]+]|\\.|.", re.DOTALL)
_SET_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_SLASH = (ord("/"), ord("/"))
_WORD_BITS = 64
_STATE_WORDS_PER_BATCH = 1 << 17


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?[\\]", r"\\\g<0>", text)


@dataclass(frozen=True)
class WildcardAutomaton:
    """An automaton that packs the states of all patterns into one bit vector of 64-bit words.

    Each pattern has a start bit plus one bit per character it consumes; a star is a self-loop on the preceding bit.
    Code points are grouped into equivalence classes that no pattern distinguishes within. For each class, ``advance``
    masks the bits reachable from the previous bit and ``stay`` masks the bits with a self-loop.
    """

    class_starts: np.ndarray
    advance: np.ndarray
    stay: np.ndarray
    initial: np.ndarray
    accepting: np.ndarray
    last_bits: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> Self:
        parsed = [
            [
                (token[0] == "*", *_parse_character_ranges(token))
                for token in _TOKEN.findall(glob)
            ]
            for glob in patterns
        ]
        bounds = {
            bound
            for tokens in parsed
            for _, _, ranges in tokens
            for low, high in ranges
            for bound in (low, high + 1)
        }
        class_starts = np.array(sorted({0, *bounds}))
        n_bits = sum(
            1 + sum(not is_star for is_star, _, _ in tokens) for tokens in parsed
        )
        n_words = n_bits // _WORD_BITS + 1
        advance, stay = np.zeros((2, len(class_starts), n_words), np.uint64)
        initial, accepting = np.zeros((2, n_words), np.uint64)

        def set_bit(masks: np.ndarray, bit: int, classes=...) -> None:
            masks[classes, bit // _WORD_BITS] |= np.uint64(1 << bit % _WORD_BITS)

        bit, last_bits = 0, []
        for tokens in parsed:
            set_bit(initial, bit)
            for is_star, negated, ranges in tokens:
                in_range = np.any(
                    [
                        (low <= class_starts) & (class_starts <= high)
                        for low, high in ranges
                    ],
                    axis=0,
                )
                bit += not is_star
                set_bit(stay if is_star else advance, bit, in_range != negated)
            set_bit(accepting, bit)
            last_bits.append(bit)
            bit += 1
        return cls(class_starts, advance, stay, initial, accepting, np.array(last_bits))

    def first_match(self, strings: Ragged) -> np.ndarray:
        """Return the index of the first matching pattern for each row of code points, or -1 if none matches."""
        classes = np.searchsorted(self.class_starts, strings.values, "right") - 1
        longest_first = np.argsort(-strings.lengths, kind="stable")
        matches = np.full(len(strings), -1, np.int32)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self.initial))
        for offset in range(0, len(strings), batch_size):
            rows = longest_first[offset : offset + batch_size]
            accepted = (
                self._run(classes, strings.starts[rows], strings.lengths[rows])
                & self.accepting
            )
            matched_idx = np.flatnonzero(accepted.any(axis=1))
            word_idx = (accepted[matched_idx] != 0).argmax(axis=1)
            bits = accepted[matched_idx, word_idx]
            lowest_set_bit = word_idx * _WORD_BITS + np.bitwise_count(
                ~bits & (bits - 1)
            )
            matches[rows[matched_idx]] = np.searchsorted(self.last_bits, lowest_set_bit)
        return matches

    def _run(
        self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Advance all strings one character at a time and return their final states. ``lengths`` must be descending."""
        states = np.tile(self.initial, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            symbol = classes[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (_WORD_BITS - 1)
            state &= self.stay[symbol]
            state |= shifted & self.advance[symbol]
        return states


def _parse_character_ranges(token: str) -> tuple[bool, list[tuple[int, int]]]:
    """Parse a token into a negation flag and a list of inclusive code point ranges."""
    if token.startswith("**"):
        return False, [(0, sys.maxunicode)]
    if token in ("*", "?"):
        return True, [_SLASH]
    if len(token) <= 2:
        return False, [(ord(token[-1]), ord(token[-1]))]
    negated = token[1] == "!" and len(token) > 3
    ranges = [
        (ord(low), ord(high or low))
        for low, high in _SET_MEMBER.findall(token[1 + negated : -1])
    ]
    return negated, [*ranges, _SLASH] if negated else ranges
