"""SentencePiece encoding and decoding for Spark columns, using the transducers in :mod:`docktide.llm.transducer`."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from docktide.llm.corpus import use_small_arrow_batches, sanitize_text
from docktide.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    slice_by_size,
    split_batches,
    slice_texts,
)
from docktide.llm.transducer import WORD_MARK, Lexicon, Normaliser

_ENCODE_BATCH_BYTES = 1 << 21
_DECODE_BATCH_IDS = 1 << 17
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class Decoder:
    """A transducer from token ids to text. It leaves its initial state after the first id flagged in ``opens``.

    Row ``n`` of ``outputs`` holds the bytes emitted for id ``n`` in the second state, and row ``vocab_size + n`` holds
    those emitted in the initial state.
    """

    outputs: Ragged
    opens: np.ndarray
    unknown_id: int

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        chunks = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_IDS
        )
        return pa.concat_arrays([self._decoded(id_lists[chunk]) for chunk in chunks])

    def _decoded(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.where((ids >= 0) & (ids < len(self.opens)), ids, self.unknown_id)
        opens_cumsum = lengths_to_bounds(self.opens[ids])
        is_leading = opens_cumsum[:-1] == np.repeat(
            opens_cumsum[bounds[:-1]], np.diff(bounds)
        )
        raw_bytes = (
            self.outputs.take(ids + is_leading * len(self.opens))
            .joined(bounds)
            .to_binary()
        )
        try:
            return raw_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw_bytes.to_pylist()
            )
            return pa.array(
                [
                    _INVALID_BYTE.sub("\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ],
                pa.string(),
            )


@dataclass(frozen=True)
class PieceCodec:
    """A compiled SentencePiece model. Rows are encoded and decoded independently, without a shuffle."""

    normaliser: Normaliser
    lexicon: Lexicon
    decoder: Decoder

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as an array of token ids, without BOS or EOS tokens. Null or empty text gives an empty array."""

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._encoded(texts[chunk])
                    for chunk in slice_texts(texts, _ENCODE_BATCH_BYTES)
                ]
            )

        return encode_pieces(sanitize_text(text))

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode an array of token ids to normalised text, replacing word boundary markers with spaces.

        A null or empty array gives an empty string, and control ids produce no output. Null and out-of-vocabulary ids
        are treated as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        decoder = self.decoder

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return decoder.decode(id_lists)

        return decode_pieces(ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``ids`` and a ``round_trip`` flag for whether they decode to its text.

        Encoding and decoding run in a single pass, so the ids are transferred between Python and the JVM only once.
        """

        def encode_and_verify(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
                ids = self._encoded(batch["text"])
                is_lossless = pc.equal(self.decoder.decode(ids), batch["text"])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, "round_trip": is_lossless}
                )

        use_small_arrow_batches(documents.sparkSession)
        texts = documents.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        return texts.mapInArrow(
            encode_and_verify, "doc_id long, ids array<int>, round_trip boolean"
        )

    def _encoded(self, texts: pa.Array) -> pa.ListArray:
        return self.lexicon.encode(
            self.normaliser.apply(Ragged.of_code_points(texts))
        ).to_lists()


def load_codec(model_path: str) -> PieceCodec:
    """Compile a unigram or BPE model with byte fallback. It is read here, so executors need not have the file."""
    serialized = Path(model_path).read_bytes()
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    _check_model_supported(model)
    spec = model.normalizer_spec
    rules = (
        dict(SentencePieceNormalizer(model_proto=serialized).decompile())
        if spec.precompiled_charsmap
        else {}
    )
    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)}
    lexicon = Lexicon.compile(
        {
            piece.piece: piece_to_id[piece.piece]
            for piece in model.pieces
            if piece.type == piece_types.NORMAL
        },
        [piece.score for piece in model.pieces],
        [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)],
        is_bpe=model.trainer_spec.model_type == TrainerSpec.BPE,
    )
    normaliser = Normaliser.compile(
        rules, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )
    return PieceCodec(normaliser, lexicon, _build_decoder(model))


def _check_model_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    piece_types = ModelProto.SentencePiece
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
    ):
        raise ValueError("only unigram and BPE models with byte fallback are supported")
    if (
        trainer.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError("the model must mark the start of each word")
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("user-defined and unused pieces are not supported")


def _build_decoder(model: ModelProto) -> Decoder:
    piece_types = ModelProto.SentencePiece
    spec = model.normalizer_spec

    def piece_to_bytes(piece: ModelProto.SentencePiece, is_leading: bool) -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        if piece.type != piece_types.NORMAL:
            return (
                model.trainer_spec.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
        strip_prefix = is_leading and (
            spec.add_dummy_prefix or spec.remove_extra_whitespaces
        )
        return (
            (piece.piece.removeprefix(WORD_MARK) if strip_prefix else piece.piece)
            .replace(WORD_MARK, " ")
            .encode()
        )

    outputs = [
        piece_to_bytes(piece, is_leading)
        for is_leading in (False, True)
        for piece in model.pieces
    ]
    starts_text = np.array(
        [
            bool(piece_to_bytes(piece, spec.remove_extra_whitespaces))
            for piece in model.pieces
        ]
    )
    unknown_id = [piece.type for piece in model.pieces].index(piece_types.UNKNOWN)
    return Decoder(Ragged.of_bytes(pa.array(outputs)), starts_text, unknown_id)
