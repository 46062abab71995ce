"""DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_BENCHMARK_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _words_sql(table: str, id_col: str, text_expr: str, pattern: str) -> str:
    """Build SQL for one row per word, with its 1-based ``place`` and its text's ``n_words``."""
    return f"""
    SELECT {id_col}, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM (SELECT {id_col}, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table})"""


def _passage_sql(id_col: str, length: int) -> str:
    """Build a window expression that collects up to ``length`` words starting at each word."""
    frame = f"ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING"
    return f"list(word) OVER (PARTITION BY {id_col} ORDER BY place {frame})"


WORDS_LEFT = f"""
WITH words AS ({_words_sql("documents", "doc_id", "text", _WORD_PATTERN)}),
windows AS (SELECT *, {_passage_sql("doc_id", 13)} AS passage FROM words),
judged AS (
    SELECT *, len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS late
    FROM windows),
covered AS (
    SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

PERPLEXITIES = f"""
WITH words AS ({_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _WORD_PATTERN)}),
grams AS (
    SELECT *, lag(word) OVER along AS previous, lag(word, 2) OVER along AS earlier
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT *, greatest(count(*) OVER () - n_words, 1) AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS singles,
           count(previous) OVER (PARTITION BY previous, word)
             - count(previous) OVER (PARTITION BY previous, word, doc_id) AS pairs,
           count(earlier) OVER (PARTITION BY earlier, previous, word)
             - count(earlier) OVER (PARTITION BY earlier, previous, word, doc_id) AS triples
    FROM grams),
scored AS (
    SELECT doc_id, least(place, 3) - sign(singles) - sign(pairs) - sign(triples) AS steps,
           CASE WHEN triples > 0 THEN triples / lag(pairs) OVER along
                WHEN pairs > 0 THEN pairs / lag(singles) OVER along
                ELSE greatest(singles, 1) / total END AS ratio
    FROM elsewhere WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(ratio * pow(0.4, steps))), 0) AS log10_score,
       pow(10, -avg(log10(ratio * pow(0.4, steps)))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE words AS ({_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _WORD_PATTERN)}),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, {_passage_sql("doc_id", 5)} AS shingle FROM words
    QUALIFY len(shingle) = least(n_words, 5)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT own, other
    FROM (SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes s ON s.doc_id = own JOIN sizes t ON t.doc_id = other
    WHERE 100 * shared >= 80 * (s.n + t.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS own FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links USING (own))
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(own) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH words AS ({_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _BENCHMARK_WORD_PATTERN)}),
windows AS (
    SELECT item_id::VARCHAR AS item, {_passage_sql("item_id", 10)} AS wanted
    FROM ({_words_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _BENCHMARK_WORD_PATTERN)})
    QUALIFY len(wanted) = least(n_words, 10)),
passages AS (
    SELECT doc_id, place, ahead[:size] AS wanted
    FROM (SELECT *, {_passage_sql("doc_id", 10)} AS ahead FROM words),
         (SELECT DISTINCT len(wanted) AS size FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(wanted))) AS hit
    FROM passages JOIN windows USING (wanted))
SELECT doc_id, (SELECT count(*) FROM words w WHERE w.doc_id = d.doc_id) AS n_words,
       count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM documents d LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
