"""DuckDB reference queries for the :mod:`tallyworks.llm.reports` reports expressible in SQL."""

import string

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _ngrams_sql(table: str, key: str, width: str) -> str:
    """Build a subquery of each ``width``-word n-gram (``run``) and 1-based position (``place``)."""
    positions = f"range(1, len(words) - {width} + 2)"
    ngrams = f"[array_to_string(words[n : n + {width} - 1], ' ') FOR n IN {positions}]"
    return f"""(
        SELECT {key}, {width} AS width, unnest({positions}) AS place, unnest({ngrams}) AS run
        FROM {table} WHERE len(words) > 0
    )"""


BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS {_ngrams_sql("items", "item", "least(13, len(words))")},
passages AS {_ngrams_sql("docs, (SELECT DISTINCT width AS size FROM windows)", "doc_id", "size")},
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (
        SELECT doc_id, item, unnest(range(p.place, p.place + p.width)) AS word
        FROM passages p JOIN windows USING (run)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_WINDOWS = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents),
repeated AS (
    SELECT * FROM {_ngrams_sql("docs", "doc_id", "35")} QUALIFY count(*) OVER (PARTITION BY run) > 1
),
removed AS (SELECT doc_id, unnest(range(place, place + width)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(run, ' ' ORDER BY place) AS text
    FROM {_ngrams_sql("docs", "doc_id", "1")} ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256({_TEXT}) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents
),
shingles AS (SELECT DISTINCT doc_id, run FROM {_ngrams_sql("docs", "doc_id", "least(3, len(words))")}),
sizes AS (SELECT doc_id, count(run) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM docs
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, size AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept,
    count(*) AS group_size
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL)
            AS original
    FROM pages
)
"""
