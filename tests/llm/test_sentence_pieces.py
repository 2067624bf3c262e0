import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from docktide.llm import queries
from docktide.llm.ragged import Ragged
from docktide.llm.sentence_pieces import load_codec
from docktide.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_documents
from tests.support import create_df, sort_rows, collect_sorted

TEXTS = st.lists(
    st.text(" aeinthrs.=-*\n▁é漢😀", max_size=40) | st.text(max_size=20),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def codec():
    return load_codec(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


def encode_texts(codec, texts):
    return (
        codec.lexicon.encode(
            codec.normaliser.apply(Ragged.of_code_points(pa.array(texts)))
        )
        .to_lists()
        .to_pylist()
    )


def make_synthetic_model(path, model_type, seed, byte_fallback=True, nfkc=False):
    """Write a model with random pieces and scores. Scores are exactly representable floats, so ties are exact."""
    rng = random.Random(seed)
    model = ModelProto()
    piece_types = ModelProto.SentencePiece
    if nfkc:
        normaliser = SentencePieceNormalizer(rule_name="nmt_nfkc")
        model.normalizer_spec.ParseFromString(normaliser.serialized_normalizer_spec())
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (seed % 2 == 0, seed < 2)
    model.normalizer_spec.escape_whitespaces = True
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    model.pieces.add(piece="<s>", type=piece_types.CONTROL)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for piece in sorted(
        {
            *"abc▁",
            *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(150)),
        }
    ):
        model.pieces.add(piece=piece, score=-rng.randint(4, 40) / 4)
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_codec_columns_match_sentencepiece_on_sample_and_edge_cases(
    spark, codec, library, sample_documents
):
    rows = [
        *sample_documents,
        *make_edge_case_documents(),
        (-1, " " * 70 + "<s> </s> <0x41>"),
    ]
    round_trip_df = (
        documents(spark, rows)
        .select("text", codec.encode().alias("ids"))
        .withColumn("back", codec.decode())
    )
    actual = round_trip_df.collect()
    assert len(actual) == len(rows)
    assert all(
        row.ids == library.encode(row.text or "") and row.back == (row.text or "")
        for row in actual
    )
    assert documents(spark, []).select(codec.decode(codec.encode())).collect() == []


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert encode_texts(codec, texts) == library.encode(texts)


@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(0, 400) | st.integers(0, 31_999), min_size=1, max_size=8))
def test_decode_matches_sentencepiece(codec, library, ids):
    ids = [1, *(token_id for token_id in ids if token_id not in (1, 2)), 2]
    assert codec.decoder.decode(pa.array([ids])).to_pylist() == [library.decode(ids)]


def test_decode_handles_null_and_out_of_range_ids(spark, codec, library):
    ids_df = create_df(spark, "ids array<int>", [(None,), ([],), ([None, -5, 32_000],)])
    assert [row[0] for row in ids_df.select(codec.decode()).collect()] == [
        "",
        "",
        library.decode([0, 0, 0]),
    ]


@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(4))
def test_codec_matches_sentencepiece_on_synthetic_models(tmp_path, model_type, seed):
    path = make_synthetic_model(
        tmp_path / "toy.model",
        model_type,
        seed,
        nfkc=(seed, model_type) == (0, TrainerSpec.UNIGRAM),
    )
    rng = random.Random(seed)
    synthetic_codec = load_codec(path)
    reference = SentencePieceProcessor(model_file=path)
    texts = [
        "".join(rng.choices("aaaabbbccc   ▁xａ\u0301ﬁ\t\x01¨", k=rng.randint(0, 30)))
        for _ in range(500)
    ]
    ids = encode_texts(synthetic_codec, texts)
    assert ids == reference.encode(texts)
    assert synthetic_codec.decoder.decode(pa.array(ids)).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids
    ]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        load_codec(
            make_synthetic_model(
                tmp_path / "toy.model", TrainerSpec.BPE, 0, byte_fallback=False
            )
        )


def test_query_round_trips_every_document(spark, sample_dir, sample_documents):
    assert queries.sentence_piece_round_trip(spark, sample_dir).where(
        "round_trip"
    ).count() == len(sample_documents)


def test_round_trip_fails_only_for_literal_word_boundary_marker(spark, codec, library):
    rows = [*make_edge_case_documents(), (-1, "a▁b")]
    expected = [
        (doc_id, library.encode(text or ""), doc_id != -1) for doc_id, text in rows
    ]
    assert collect_sorted(codec.round_trip(documents(spark, rows))) == sort_rows(
        expected
    )
    assert codec.round_trip(documents(spark, [])).collect() == []
