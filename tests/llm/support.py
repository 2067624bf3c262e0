"""Small test corpora for the text operators. All texts are synthetic."""

import random
import re

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "kept",
    "score",
    "label",
    "spans",
    "words",
    "length",
    "source",
    "fingerprint",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "ber",
    "dan",
    "fel",
    "gor",
)


def generate_text(seed, n_words=80, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_edge_case_documents():
    """Return rows with nulls, blanks, unusual characters, a very long text, ties, and duplicate rows and ids."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, " two\tWords "),
        (
            9005,
            "Ünï İstanbul\u00a0no-break\u2003em\u0085nel 漢字 😀😀 e\u0301 \x00 \x1c nul\r\nline\n\nline\n",
        ),
        (9006, generate_text("long", 60_000)),
        (9007, "a" * 3000),
        (9008, generate_text("tie")),
        (9009, generate_text("tie")),
        (9010, generate_text("repeated row")),
        (9010, generate_text("repeated row")),
        (9011, generate_text("one id")),
        (9011, generate_text("two texts")),
        (None, generate_text("no id")),
        (None, None),
        (-(2**63), generate_text("smallest id")),
        (2**63 - 1, generate_text("smallest id")),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame of ``(doc_id, text)`` rows with extra columns that expose column name collisions."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *[f"`{name}` string" for name in CONFLICTING_COLUMNS]]
    )
    return create_df(
        spark, schema, [(*row, *CONFLICTING_COLUMNS[:-1], None) for row in rows]
    ).repartition(partitions)
