"""DuckDB reference queries for testing the corpus query results that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc)
GROUP BY doc, doc_id
"""

TEXT_STATISTICS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), triples AS (
    SELECT doc, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS triple
    FROM placed WINDOW own AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc, triple) > 1
), covered AS (
    SELECT doc, count(DISTINCT place + step) AS covered FROM repeated, range(3) steps(step)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc)
"""

BEST_MATCHES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS terms
    FROM documents
), corpus AS (
    SELECT count(*) AS documents, sum(len(terms)) AS total FROM docs
), postings AS (
    SELECT doc, doc_id, size, term, count(*) AS tf
    FROM (SELECT doc, doc_id, len(terms) AS size, unnest(terms) AS term FROM docs) GROUP BY ALL
), frequencies AS (
    SELECT term, count(*) AS df FROM postings GROUP BY term
), impacts AS (
    SELECT doc, doc_id, term, ceil(2 ** 20 * ln(1 + (documents - df + 0.5) / (df + 0.5))
        * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * size * documents / total))) AS impact
    FROM postings JOIN frequencies USING (term), corpus
), scores AS (
    SELECT q.doc AS query, q.doc_id AS query_id, d.doc_id, sum(q.tf * impact) / 2 ** 20 AS score
    FROM postings q JOIN impacts d USING (term)
    WHERE q.doc_id % 100 = 0
    GROUP BY q.doc, q.doc_id, d.doc, d.doc_id
)
SELECT query_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""
