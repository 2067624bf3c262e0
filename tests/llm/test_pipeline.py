import corpus_pipeline
from docktide.llm import exact_dedup, packing, secrets, simhash, toxicity
from docktide.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_packing import validate_and_count_tokens
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import collect_sorted, write_rows

CORPUS_SCHEMA = ", ".join(
    [
        "doc_id long, text string, n_chars long",
        *[f"`{name}` string" for name in CONFLICTING_COLUMNS],
    ]
)
LABELS_SCHEMA = "doc_id long, toxic int"


def write_corpus(data_dir, rows, labels):
    corpus_rows = [
        (doc_id, text, text and len(text) or None, *CONFLICTING_COLUMNS)
        for doc_id, text in rows
    ]
    write_rows(data_dir / "documents.parquet", CORPUS_SCHEMA, corpus_rows)
    write_rows(data_dir / "labels.parquet", LABELS_SCHEMA, labels)
    return str(data_dir)


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    article = generate_text("article", 5000)
    labelled_rows = [
        (n, generate_text(n) if n % 4 else generate_toxic_text(n)) for n in range(200)
    ]
    # The password is synthetic test data.
    injected_rows = [
        (300, generate_toxic_text(300)),
        (301, article),
        (302, article + " indeed"),
        (303, "my password: hunter22 ok"),
    ]
    data_dir = write_corpus(
        tmp_path,
        labelled_rows + injected_rows + make_edge_case_documents(),
        [(n, int(n % 4 == 0)) for n in range(200)],
    )

    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.schema == input_docs.schema
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted(
                input_docs.select("doc_id").exceptAll(docs.select("doc_id"))
            )
        ]
    assert dropped_ids == {
        "toxicity": [*range(0, 200, 4), 300],
        "exact_dedup": [9000, 9001, 9009, 9010, 2**63 - 1, None],
        "simhash_near_dedup": [302],
        "secret_scans": [],
    }
    assert collect_sorted(docs.where("doc_id = 303"), "text", "n_chars") == [
        ("my [REDACTED] ok", 16)
    ]

    packed_df = corpus_pipeline.run(spark, data_dir)
    validate_and_count_tokens(packed_df.collect(), 1024)
    assert collect_sorted(packed_df.where("piece = 0"), "doc_id") == collect_sorted(
        docs, "doc_id"
    )
    piece_columns = ("doc_id", "piece", "ids_crc32")
    assert collect_sorted(packed_df, *piece_columns) == collect_sorted(
        corpus_pipeline.pack_sequences(spark, docs, data_dir), *piece_columns
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_chained_operators_produce_sequences_without_intermediate_tables(
    spark, sample_dir
):
    documents, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(
        documents, labels.selectExpr("doc_id", "toxic AS label")
    )
    cleaned_df = exact_dedup.drop_exact_duplicates(
        toxicity.drop_toxic(documents, model).checkpoint()
    )
    cleaned_df = secrets.redact_secrets(simhash.drop_near_duplicates(cleaned_df))
    pieces = tokenize_into_pieces(
        cleaned_df,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
        max_tokens=1024,
    )
    sequences = packing.assemble_sequences(packing.pack_pieces(pieces, 1024)).collect()
    assert {(doc_id,) for sequence in sequences for doc_id in sequence.doc_ids} == set(
        collect_sorted(cleaned_df, "doc_id")
    )
    assert max(len(sequence.ids) for sequence in sequences) == 4 * 1024
