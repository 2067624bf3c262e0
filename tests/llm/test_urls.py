import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import queries, queries_sql
from docktide.llm.ragged import Ragged
from docktide.llm.urls import ALLOW, BLOCK, GlobRule, SiteRule, apply_url_rules
from docktide.llm.wildcards import WildcardAutomaton
from tests.support import assert_matches_sql, create_df, collect_sorted, write_rows

PAGES_SCHEMA = "page_id long, url string, host int, outcome int, verdict int"

GLOB_TO_REGEX = {
    **{token: token for token in ("a", "é", "/", "[a-b]", r"\*")},
    **{"?": "[^/]", "*b": "[^/]*b", "**/": ".*/", "[!a]": "[^a/]"},
}

EXPECTED_BY_URL = {
    "https://WWW.Example.COM/en/a?x=/es/#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://casino.com/": ("casino.com", "/", "com/", ALLOW),
    "http://a.com?next=http://b.net/es/": ("a.com", "", None, ALLOW),
    "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW),
    "://net/fr/\n": ("net", "/fr/\n", "net/fr/", BLOCK),
    "http://É.net/es": ("É.net", "/es", None, ALLOW),
    "http://big-casino.org": ("big-casino.org", "", None, BLOCK),
    "http://a.org/"
    + "x/" * 5000
    + "setup.exe": ("a.org", "/" + "x/" * 5000 + "setup.exe", None, BLOCK),
    "http://me@films.XXX.:8080/": ("me@films.xxx.:8080", "/", None, BLOCK),
    "http://casino@a.org/100%": ("casino@a.org", "/100%", None, ALLOW),
    "http://a.org//%4Cogin/./": ("a.org", "//%4Cogin/./", None, BLOCK),
    "http://a.org/wp-admin/../../a+b": ("a.org", "/wp-admin/../../a+b", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5),
        min_size=30,
        max_size=60,
    ),
    st.lists(st.text("ab/é*\n", max_size=7), min_size=1, max_size=30),
)
def test_automaton_first_match_agrees_with_regex(patterns, strings):
    automaton = WildcardAutomaton.compile(["".join(tokens) for tokens in patterns])
    regexes = [
        re.compile("".join(GLOB_TO_REGEX[token] for token in tokens), re.DOTALL)
        for tokens in patterns
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in strings
    ]
    assert (
        automaton.first_match(Ragged.of_code_points(pa.array(strings))).tolist()
        == expected
    )


def test_pattern_can_span_multiple_bitset_words():
    automaton = WildcardAutomaton.compile(["ab" * 100 + "*c"])
    strings = pa.array(["ab" * 100 + "c", "ab" * 120 + "c", "ab" * 99 + "c"])
    assert automaton.first_match(Ragged.of_code_points(strings)).tolist() == [0, 0, -1]


def test_url_verdicts_match_expected_values(spark, tmp_path):
    write_rows(
        tmp_path / "pages.parquet",
        PAGES_SCHEMA,
        [(n, url, 1, 2, None) for n, url in enumerate(EXPECTED_BY_URL)],
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert collect_sorted(verdicts_df.drop("glob")) == [
        (n, *expected) for n, expected in enumerate(EXPECTED_BY_URL.values())
    ]
    assert_matches_sql(verdicts_df, tmp_path, queries_sql.URL_VERDICTS)


def test_url_rules_handle_ties_duplicate_rows_and_special_characters(spark):
    site_rules = [SiteRule(BLOCK, "a.org", "/[*]"), SiteRule(ALLOW, "a.org", "/[*]")]
    urls = ("x://a.org/[*]", "x://a.org/[*]", "x://a.org/*", "x://b")
    pages_df = create_df(spark, PAGES_SCHEMA, [(None, url, 1, 2, 3) for url in urls])
    verdicts_df = apply_url_rules(
        pages_df,
        site_rules,
        [GlobRule(ALLOW, "*.org"), GlobRule(BLOCK, "a.*")],
        otherwise=BLOCK,
    )
    site_match = ("a.org/[*]", BLOCK, None)
    assert collect_sorted(verdicts_df, "rule", "verdict", "glob") == [
        site_match,
        site_match,
        (None, ALLOW, "*.org"),
        (None, BLOCK, None),
    ]
    assert {row.verdict for row in apply_url_rules(pages_df, [], []).collect()} == {
        ALLOW
    }
    assert apply_url_rules(create_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_url_verdicts_match_sql_on_sample_corpus(spark, corpus_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, corpus_dir), corpus_dir, queries_sql.URL_VERDICTS
    )
