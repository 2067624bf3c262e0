"""Allow or block web pages by URL. A bit-parallel wildcard automaton evaluates all rules in a list at once."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.corpus import sanitize_text
from docktide.llm.ragged import Ragged
from docktide.llm.wildcards import WildcardAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class SiteRule:
    """A rule that applies to a lowercase ``host`` and all its subdomains, for paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if "/" in self.host or not self.path.startswith("/"):
            raise ValueError(
                f"{self}: the path, and only the path, must start with a slash"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def globs(self) -> tuple[str, str]:
        return f"{escape(str(self))}**", f"*.{escape(str(self))}**"


@dataclass(frozen=True)
class GlobRule:
    """A rule that applies to each :func:`canonical_url` matching ``glob``.

    See :mod:`docktide.llm.wildcards` for the syntax. A glob without a slash matches the host, regardless of path.
    """

    verdict: str
    glob: str

    def __str__(self) -> str:
        return self.glob

    def globs(self) -> tuple[str, ...]:
        return (self.glob,) if "/" in self.glob else (self.glob, f"{self.glob}/**")


# Hosts of gambling, adult, pharmacy, spam and advertising sites, and paths with no useful text content.
_BLOCKED_HOSTS = (
    "*casino*",
    "*poker*",
    "*[.-]bets[.-]*",
    "*betting*",
    "*porn*",
    "*.xxx",
    "adult[.-]*",
    "*[.-]adult[.-]*",
    "*viagra*",
    "*[.-]pills[.-]*",
    "spam[.-]*",
    "*[.-]spam[.-]*",
    "ads[.-]*",
    "*.ads[.-]*",
)
_BLOCKED_PATHS = (
    "**/wp-admin/**",
    "**/cgi-bin/**",
    "**/login",
    "**/cart",
    "**/*.exe",
    "**/*.apk",
    "**/*.zip",
)
DEFAULT_GLOB_RULES = tuple(
    GlobRule(BLOCK, glob) for glob in (*_BLOCKED_HOSTS, *_BLOCKED_PATHS)
)


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def canonical_url(host: Column, path: Column) -> Column:
    """Normalize a host and path so that equivalent URLs cannot bypass a glob rule.

    Lowercases the URL, decodes percent escapes and resolves ``.`` and ``..`` segments. Removes the user info, port,
    trailing dot of the host, trailing slash and empty segments.
    """

    def decode_and_lowercase(text: Column) -> Column:
        return F.lower(
            F.coalesce(
                F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
            )
        )

    def resolve_segment(prefix: Column, segment: Column) -> Column:
        parent_path = F.regexp_replace(prefix, r"/[^/]*\z", "")
        return F.when(segment == "..", parent_path).otherwise(
            F.concat(prefix, F.lit("/"), segment)
        )

    segments = F.filter(
        F.split(decode_and_lowercase(path), "/"), lambda segment: ~segment.isin("", ".")
    )
    hostname = decode_and_lowercase(
        F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    )
    return F.concat(hostname, F.aggregate(segments, F.lit(""), resolve_segment))


def apply_url_rules(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = DEFAULT_GLOB_RULES,
    otherwise: str = ALLOW,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``glob`` for each ``page_id, url`` row.

    The longest site rule matching the non-canonicalized host and path takes precedence and is reported in ``rule``;
    ties go to the first rule. If none matches, the first glob rule matching the canonical URL applies and is reported
    in ``glob``. Unmatched pages get the verdict ``otherwise``. A null URL, or one without ``://``, has an empty host
    and path. Rows are evaluated independently in a single scan, so IDs may be null or duplicated. Other columns are
    ignored.
    """
    longest_first = sorted(site_rules, key=lambda rule: -len(str(rule)))
    url = sanitize_text("url")
    url_parts = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    matched = url_parts.select(
        "*",
        _first_matching_rule(longest_first, F.concat("host", "path")).alias("site"),
        _first_matching_rule(
            glob_rules, canonical_url(F.col("host"), F.col("path"))
        ).alias("wildcard"),
    )
    return matched.select(
        *url_parts.columns,
        F.col("site.name").alias("rule"),
        F.coalesce("site.verdict", "wildcard.verdict", F.lit(otherwise)).alias(
            "verdict"
        ),
        F.when(F.col("site.name").isNull(), F.col("wildcard.name")).alias("glob"),
    )


def _first_matching_rule(rules: Sequence[SiteRule | GlobRule], url: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the first matching rule. Both are null if no rule matches."""
    automaton = WildcardAutomaton.compile(
        [glob for rule in rules for glob in rule.globs()]
    )
    rule_verdicts = [(str(rule), rule.verdict) for rule in rules for _ in rule.globs()]
    lookup = pa.array(
        [(None, None), *rule_verdicts],
        pa.struct({"name": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("name string, verdict string")
    def match_first_rule(urls: pa.Array) -> pa.Array:
        return lookup.take(automaton.first_match(Ragged.of_code_points(urls)) + 1)

    return match_first_rule(url)
