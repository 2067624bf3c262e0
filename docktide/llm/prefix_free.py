"""Suffix sorting for repetitive text using prefix-free parsing (Boucher et al., 2019).

A rolling hash marks some short windows as triggers, and a phrase runs from one trigger through the next. Phrase
suffixes longer than a trigger form a prefix-free set. Text suffixes can therefore be ordered by their leading phrase
suffix, with ties broken by the sequence of phrases that follows. Only the dictionary of distinct phrases and the
parse (one id per phrase occurrence) need sorting.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from docktide.llm.ragged import Ragged, run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_BYTES = 8


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash modulo ``2**64`` of every ``width``-byte window. The high bits are well mixed."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        data * np.full(len(data), pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    hashes *= np.full(len(hashes), _HASH_BASE, np.uint64).cumprod()
    hashes *= np.uint64(pow(_HASH_BASE, width, 1 << 64))
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a view of every 8-byte window as a big-endian uint64, which preserves lexicographic order."""
    return np.ndarray(len(data) - _WORD_BYTES + 1, ">u8", data, strides=1)


@dataclass(frozen=True)
class PrefixFreeParse:
    """A text encoded as a phrase ``dictionary``, a sequence of phrase ids (``parse``) and their text ``starts``."""

    dictionary: Ragged
    parse: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, text: np.ndarray, trigger_bytes: int = 6, mean_phrase_bytes: int = 24
    ) -> Self:
        """Parse a non-empty text. It must not contain byte 255, which never occurs in UTF-8."""
        padded = np.concatenate([text + 1, np.zeros(trigger_bytes, np.uint8)])
        # The trailing zero padding hashes to 0, so it is always the last trigger.
        is_trigger = rolling_hashes(padded, trigger_bytes) <= np.uint64(
            ((1 << 64) - 1) // mean_phrase_bytes
        )
        is_trigger[0] = True
        triggers = np.flatnonzero(is_trigger)
        phrases = Ragged(padded, np.array([0, len(padded)])).cut(
            triggers[:-1], np.diff(triggers) + trigger_bytes
        )
        return cls(*phrases.distinct(), triggers[:-1])

    def sort_suffixes(self, positions: np.ndarray) -> np.ndarray:
        """Return ``positions`` sorted by the text suffix that starts at each one."""
        dictionary_ranks = _dictionary_ranks(self.dictionary)
        phrase_starts = self.dictionary.starts[self.parse]
        parse_ranks = _suffix_ranks(
            dictionary_ranks[phrase_starts], np.arange(len(self.parse), 0, -1), known=1
        )
        phrase_indices = np.searchsorted(self.starts, positions, "right") - 1
        head_ranks = dictionary_ranks[
            phrase_starts[phrase_indices] + positions - self.starts[phrase_indices]
        ]
        tail_ranks = np.append(parse_ranks, 0)[phrase_indices + 1]
        return positions[np.argsort(head_ranks << 32 | tail_ranks)]


def _dictionary_ranks(dictionary: Ragged) -> np.ndarray:
    """Rank every phrase suffix. Equal suffixes of different phrases share a rank."""
    suffix_lengths = np.repeat(dictionary.ends, dictionary.lengths) - np.arange(
        len(dictionary.values)
    )
    words = uint64_windows(
        np.append(dictionary.values, np.zeros(_WORD_BYTES - 1, np.uint8))
    ).astype(np.uint64)
    excess_bits = (8 * np.maximum(_WORD_BYTES - suffix_lengths, 0)).astype(np.uint8)
    return _suffix_ranks(
        words >> excess_bits << excess_bits, suffix_lengths, known=_WORD_BYTES
    )


def _suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, known: int
) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``keys`` are sort keys for the first ``known`` symbols of each suffix. ``suffix_lengths`` are measured in symbols.
    """
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        old_starts = run_starts(ranks[tied])
        group_starts = run_starts(keys[order])
        sizes = np.diff(group_starts, append=len(tied))
        ranks[tied] += np.repeat(group_starts, sizes) - np.repeat(
            old_starts, np.diff(old_starts, append=len(tied))
        )
        tied = tied[np.repeat(sizes > 1, sizes)]
        tied = tied[suffix_lengths[tied] >= known]
        keys = ranks[tied] << 32 | np.where(
            suffix_lengths[tied] > known, ranks.take(tied + known, mode="clip") + 1, 0
        )
        known *= 2
    return ranks
