"""Credential detection and redaction using only built-in Spark expressions.

Three base patterns match secrets with a known format. Any other long token is a secret if one of its cores (the
substrings left after stripping fixed labels such as ``sk_live_``) passes the tests in :mod:`docktide.llm.randomness`.
The p-value cutoff is calibrated on the whole corpus, separately for each encoding and length bucket, because the tests
have less power on short cores and produce more false positives there.
"""

from collections import defaultdict
from collections.abc import Mapping
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.corpus import sanitize_text
from docktide.llm.expressions import let, evaluate_once, prefix_scan
from docktide.llm.randomness import run_randomness_tests

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Patterns for an assignment to a credential-like name, an access key id, a long hexadecimal number, and any token
# long enough to be tested for randomness.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
_MIN_TOKEN_CHARACTERS = 20
_TOKEN = f"[A-Za-z0-9+/_-]{{{_MIN_TOKEN_CHARACTERS},}}={{0,2}}"
_MIN_ASSIGNED_CHARACTERS = 6

# "_", "/" and "-" delimit the parts of a token, and a single-case or capitalised part is a label. The body spans from
# the first non-label part to the last, so a key whose alphabet includes those delimiters stays intact.
_LABEL = "(?:[A-Z]?[a-z0-9]*+|[A-Z0-9]*+)(?:[_/-]|$)"
_BODY = f"^(?:{_LABEL})*+((?:.*[_/-])?(?!{_LABEL})[^_/-]+)"
_LONG_PART = f"[^_/-]{{{_MIN_TOKEN_CHARACTERS},}}"
_MIN_BODY_CHARACTERS = 8

# Candidate p-value cutoffs. All tokens above the last one are assumed to be random.
_CUTOFFS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)

# Match offsets are packed into one long, with the end in this many low bits and the start in the high bits. Spark's
# array_except uses a hash set for numeric arrays, but falls back to pairwise comparison for arrays of structs.
_END_BITS = 32


def calibrate_cutoffs(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, float]:
    """Return the minimum ``p_random`` for a secret in each stratum, keyed like ``base64/32`` for lengths 32 to 63.

    Random cores have uniform p-values, so the count above 0.5 estimates how many random cores exceed any lower
    cutoff (Storey, 2002). Any excess is attributed to false discoveries. Each stratum gets the lowest cutoff that keeps
    their estimated proportion within ``false_discovery_rate``. Every distinct core in the corpus is counted once.
    """
    tokens = documents.select(
        F.explode(F.regexp_extract_all(sanitize_text(), F.lit(_TOKEN), 0)).alias(
            "token"
        )
    ).distinct()
    token, core = F.col("token"), F.col("core")
    cores = tokens.select(token, F.explode(_extract_cores(token)).alias("core")).where(
        _is_representative_core(core, token)
    )
    scores = cores.select(core).distinct().select(F.inline(F.array(_score_core(core))))
    passed_cutoff = F.explode(
        F.filter(F.lit(list(_CUTOFFS)), lambda cutoff: F.col("p_random") >= cutoff)
    )
    pass_counts = defaultdict(lambda: dict.fromkeys(_CUTOFFS, 0))
    # Safe to collect: there is only one row per encoding, power-of-two length bucket and cutoff.
    for stratum, cutoff, count in (
        scores.select("stratum", passed_cutoff)
        .groupBy("stratum", "col")
        .count()
        .collect()
    ):
        pass_counts[stratum][cutoff] = count
    return {
        stratum: _lowest_cutoff_for_fdr(counts, false_discovery_rate)
        for stratum, counts in sorted(pass_counts.items())
    }


def find_secret_spans(text: Column, cutoffs: Mapping[str, float]) -> Column:
    """Return an array of ``kind, start, end`` for a non-null text, sorted by start and then in :data:`KINDS` order.

    Offsets are zero-based code point positions and the end is exclusive. An ``assign`` span covers both the name and
    the value. Spans of the same kind never overlap, and a ``random`` span is dropped if a base span has the same
    offsets. A stratum missing from ``cutoffs`` defaults to the lowest candidate cutoff.
    """
    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<string>"), F.lit(list(cutoffs.values()))
    )

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_CHARACTERS
        )

    def is_random(match: Column) -> Column:
        def meets_cutoff(score: Column) -> Column:
            return score["p_random"] >= F.coalesce(
                cutoff_map[score["stratum"]], F.lit(_CUTOFFS[0])
            )

        return F.exists(
            _extract_cores(match),
            lambda core: _is_representative_core(core, match)
            & let(_score_core(core), meets_cutoff),
        )

    def build_sorted_spans(base_offsets: Column) -> Column:
        by_kind = F.array_append(
            base_offsets,
            F.array_except(
                _find_match_offsets(text, _TOKEN, is_random), F.flatten(base_offsets)
            ),
        )
        ranked = F.transform(
            by_kind,
            lambda offsets, rank: F.transform(
                offsets, lambda packed: to_sortable_span(packed, rank)
            ),
        )
        return F.sort_array(F.flatten(ranked))["span"]

    def to_sortable_span(packed: Column, rank: Column) -> Column:
        start = F.shiftright(packed, _END_BITS).cast("int").alias("start")
        end = (packed % (1 << _END_BITS)).cast("int").alias("end")
        kind = F.lit(list(KINDS))[rank]
        return F.struct(
            start,
            rank.alias("rank"),
            F.struct(kind.alias("kind"), start, end).alias("span"),
        )

    base_offsets = F.array(
        _find_match_offsets(text, _ASSIGNMENT, has_min_value_length),
        _find_match_offsets(text, _ACCESS_KEY),
        _find_match_offsets(text, _HEX),
    )
    return let(base_offsets, build_sorted_spans)


def scan_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans`` from :func:`find_secret_spans`. Null or empty texts have none."""
    cutoffs = calibrate_cutoffs(documents, false_discovery_rate)
    return documents.select(
        "doc_id",
        evaluate_once(
            spans=let(sanitize_text(), lambda text: find_secret_spans(text, cutoffs))
        ),
    )


def redact_secrets(
    documents: DataFrame, false_discovery_rate: float = 0.05, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each group of overlapping or adjacent secret spans in ``text`` with a single ``marker``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    cutoffs = calibrate_cutoffs(documents, false_discovery_rate)

    def redact_text(text: Column) -> Column:
        return let(
            find_secret_spans(text, cutoffs),
            lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans, marker)),
        )

    return documents.withColumn(
        "text", F.coalesce(let(sanitize_text(), redact_text), "text")
    )


def _extract_cores(token: Column) -> Column:
    """Return the substrings to test for randomness: the token's long parts and body, or else the whole token.

    Keeping labels would bias the p-values of all keys of the same type, which calibration would treat as false
    positives. Keeping only the most random substring would bias them the other way and mask real false positives.
    """
    unpadded = F.translate(token, "=", "")
    body = F.regexp_extract(unpadded, _BODY, 1)
    parts = F.regexp_extract_all(unpadded, F.lit(_LONG_PART), 0)
    fallback = F.when(F.size(parts) > 0, parts).otherwise(F.array(unpadded))
    return F.when(
        F.length(body) >= _MIN_BODY_CHARACTERS, F.array_union(F.array(body), parts)
    ).otherwise(fallback)


def _is_representative_core(core: Column, token: Column) -> Column:
    """Accept a short core only if its whole token meets the lowest cutoff, since short names often look random."""
    return (F.length(core) >= _MIN_TOKEN_CHARACTERS) | (
        run_randomness_tests(token)["p_random"] >= _CUTOFFS[0]
    )


def _score_core(core: Column) -> Column:
    """Return a struct of the core's ``stratum`` and ``p_random``."""
    length_bucket = F.pow(2, F.length(F.bin(F.length(core))) - 1).cast("long")

    def build_score(result: Column) -> Column:
        return F.struct(
            F.concat_ws("/", result["encoding"], length_bucket).alias("stratum"),
            result["p_random"].alias("p_random"),
        )

    return let(run_randomness_tests(core), build_score)


def _lowest_cutoff_for_fdr(
    pass_counts: Mapping[float, int], false_discovery_rate: float
) -> float:
    tail_count = pass_counts[_CUTOFFS[-1]] + 1
    # Add two standard errors so that sampling noise does not cause real secrets to be missed in small strata.
    n_random = (tail_count + 2 * tail_count**0.5) / (1 - _CUTOFFS[-1])
    return next(
        cutoff
        for cutoff in _CUTOFFS
        if n_random * (1 - cutoff) >= (1 - false_discovery_rate) * pass_counts[cutoff]
    )


def _find_match_offsets(
    text: Column, pattern: str, predicate=lambda match: F.lit(True)
) -> Column:
    """Return the packed offsets of the leftmost non-overlapping matches that satisfy ``predicate``.

    Spark returns the matches and the gaps between them but not their positions, so offsets are computed as a
    cumulative sum of their lengths.
    """

    def pack_offsets(match: Column, end: Column) -> Column:
        return F.shiftleft((end - F.length(match)).cast("long"), _END_BITS) + end

    def compute_offsets(matches: Column, accepted: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        offsets = F.filter(
            F.zip_with(matches, ends, pack_offsets), lambda _, index: accepted[index]
        )
        return F.when(F.array_contains(accepted, True), offsets).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, predicate),
            lambda accepted: compute_offsets(matches, accepted),
        ),
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def get_preceding_gap(span: Column, index: Column) -> Column:
            is_group_start = (index == 0) | (span["start"] > F.get(max_ends, index - 1))
            return F.when(
                is_group_start,
                slice_text(F.zeroifnull(F.get(max_ends, index - 1)), span["start"]),
            )

        trailing_text = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.array_join(
            F.array_append(F.transform(spans, get_preceding_gap), trailing_text), marker
        )

    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.split(text, ""),
        lambda characters: let(
            max_ends, lambda bound_ends: rebuild_text(characters, bound_ends)
        ),
    )
