"""Tokenize documents with a ``tokenizers`` vocabulary file and split the token ids into pieces."""

import json
import os
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docktide.llm.corpus import use_small_arrow_batches, sanitize_text
from docktide.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    slice_by_size,
    split_batches,
    slice_texts,
)

_CHUNK_BYTES = 2 << 20
_EXPAND_BATCH_BYTES = 1 << 18
_ENCODE_BATCH_BYTES = 1 << 11
_CACHE_BYTES = 4 << 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return rows of ``doc_id, piece, start, length, ids``.

    Only documents longer than ``max_tokens`` are split; the first piece holds the remainder and all others are full.
    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian uint32 values. A null or
    empty text yields one piece containing only ``end_id``. The tokenizer file is read on the driver and shipped in
    the task closure, so executors do not need a local copy.
    """
    use_small_arrow_batches(documents.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_word_cache = _encodes_words_independently(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _CachedWordEncoder(tokenizer).encode
            if use_word_cache
            else partial(_encode_by_text, tokenizer)
        )
        for batch in split_batches(batches, _CHUNK_BYTES):
            for chunk, ids in encode(batch["text"]):
                terminated_ids = Ragged(
                    np.insert(ids.values, ids.ends, end_id),
                    ids.bounds + np.arange(len(ids) + 1),
                )
                yield _build_pieces_batch(
                    batch["doc_id"][chunk], terminated_ids, max_tokens
                )

    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: Ragged, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-ids.lengths // max_tokens)
    row_idx = np.repeat(np.arange(len(ids)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    starts = np.maximum(
        ids.lengths[row_idx] - (n_pieces[row_idx] - piece_idx) * max_tokens, 0
    )
    pieces = Ragged(
        ids.values, np.append(ids.starts[row_idx] + starts, len(ids.values))
    )
    columns = [
        doc_ids.take(row_idx),
        piece_idx.astype(np.int32),
        starts,
        pieces.lengths,
        pieces.to_binary(),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding each word with its leading space gives the same ids as encoding the whole text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    splits_at_spaces = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
    )
    spans_spaces = [
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    ]
    return config["normalizer"] is None and splits_at_spaces and not any(spans_spaces)


def _encode_by_text(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, Ragged]]:
    for chunk in slice_texts(texts, _EXPAND_BATCH_BYTES):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
        ]
        yield chunk, Ragged(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            lengths_to_bounds(list(map(len, ids))),
        )


class _CachedWordEncoder:
    """Encodes and caches distinct words, which is several times cheaper than encoding every text in full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # A byte-level vocabulary represents each byte as one character, so a token's length is its size in bytes.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._known_words = pa.array([], pa.binary())
        self._known_ids = Ragged(np.zeros(0, "<u4"), lengths_to_bounds([]))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        text_bytes = Ragged.of_bytes(texts)
        is_visible = (text_bytes.values > ord(" ")) & (text_bytes.values <= ord("~"))
        # A space next to a visible ASCII character always starts a token, regardless of whitespace on its other side.
        is_word_start = np.zeros(len(text_bytes.values) + 1, bool)
        is_word_start[1:-2] = (text_bytes.values[1:-1] == ord(" ")) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_word_start[text_bytes.bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        text_word_bounds = np.searchsorted(word_bounds, text_bytes.bounds)
        unique_words, inverse_idx = Ragged(text_bytes.values, word_bounds).distinct()
        encoded = self._recall_or_encode(unique_words.to_binary())
        for chunk in slice_by_size(text_bytes.lengths, _EXPAND_BATCH_BYTES):
            bounds = text_word_bounds[chunk.start : chunk.stop + 1]
            yield chunk, encoded.take(inverse_idx[bounds[0] : bounds[-1]]).joined(
                bounds - bounds[0]
            )

    def _recall_or_encode(self, words: pa.Array) -> Ragged:
        cache_idx = (
            pc.index_in(words, value_set=self._known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        new_words = words.filter(cache_idx < 0)
        cached_ids = self._known_ids
        cache_idx[cache_idx < 0] = len(cached_ids) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words.cast(pa.string()))
        ids = Ragged(
            np.append(cached_ids.values, new_ids.values),
            np.append(cached_ids.starts, len(cached_ids.values) + new_ids.bounds),
        )
        if self._known_words.nbytes < _CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words, deriving their boundaries from token byte lengths, which is cheaper than tracking offsets."""
        word_lengths = Ragged.of_bytes(words).lengths
        ids = array("I")
        for chunk in slice_by_size(word_lengths, _ENCODE_BATCH_BYTES):
            batch = [words[chunk].to_numpy(zero_copy_only=False).tolist()]
            ids.extend(
                self._tokenizer.encode_batch_fast(
                    batch, is_pretokenized=True, add_special_tokens=False
                )[0].ids
            )
        return Ragged(
            np.array(ids, "<u4"),
            np.searchsorted(
                lengths_to_bounds(self._token_bytes.take(ids)),
                lengths_to_bounds(word_lengths),
            ),
        )
