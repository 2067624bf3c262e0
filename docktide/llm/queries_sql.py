"""DuckDB statements for the text queries whose whole result SQL can state. The tests compare the two."""

from docktide.llm.urls import DEFAULT_GLOB_RULES

EXACT_COPIES = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(text) AS text_sha256
FROM bare
WINDOW best_first AS (PARTITION BY text ORDER BY code_points DESC, doc_id NULLS LAST)
"""

_GLOB_ROWS = ", ".join(
    f"({rank}, '{rule.verdict}', '{rule.glob}')"
    for rank, rule in enumerate(DEFAULT_GLOB_RULES)
)

URL_VERDICTS = rf"""
WITH site_rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), glob_rules AS (
    SELECT *, replace(replace(replace(pattern, '.', '\.'), '*', '[^/]*'), '[^/]*[^/]*', '.*')
              || CASE WHEN contains(pattern, '/') THEN '' ELSE '(/.*)?' END AS expression
    FROM (VALUES {_GLOB_ROWS}) AS listed(rank, verdict, pattern)
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), spelled AS (
    SELECT *, regexp_extract(host, '(?s)^(?:.*@)?(.*?)\.?(?::[0-9]*)?$', 1) AS bare_host,
           lower(coalesce(try(url_decode(bare_host)), bare_host)) || list_reduce(
               string_split(lower(coalesce(try(url_decode(path)), path)), '/'),
               lambda folders, segment: CASE WHEN segment IN ('', '.') THEN folders
                   WHEN segment = '..' THEN regexp_replace(folders, '/[^/]*$', '') ELSE folders || '/' || segment END
           ) AS canonical
    FROM parts
), matched AS (
    SELECT *,
           (SELECT arg_max(r, length(r.host || r.path)) FROM site_rules r
            WHERE ends_with('.' || parts.host, '.' || r.host) AND starts_with(parts.path, r.path)) AS site,
           (SELECT arg_min(g, g.rank) FROM glob_rules g
            WHERE regexp_full_match(canonical, g.expression, 's')) AS wildcard
    FROM spelled AS parts
)
SELECT page_id, host, path, site.host || site.path AS rule,
       coalesce(site.verdict, wildcard.verdict, 'allow') AS verdict,
       CASE WHEN site IS NULL THEN wildcard.pattern END AS "glob"
FROM matched
"""
