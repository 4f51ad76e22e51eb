"""DuckDB reference SQL for the corpus query columns that can be computed exactly. Not designed to scale."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_LOWERCASE_WORDS_SQL = f"""
SELECT doc_id, {_WORDS_SQL} AS words
FROM (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
"""

TEXT_STATISTICS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, n, [word, lead(word) OVER w, lead(word, 2) OVER w] AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY n)
),
repeats AS (
    SELECT doc_id, count(DISTINCT n + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n, len(words) AS size
        FROM ({_LOWERCASE_WORDS_SQL})
    )
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY n <= greatest(size - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b
      ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT *, (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

HAMMING_NEIGHBOURS = """
WITH codes AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings
    WHERE len(embedding) > 0
),
distances AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           len([1 FOR p IN list_zip(query.bits, other.bits) IF (p[1] IS TRUE) <> (p[2] IS TRUE)]) AS apart
    FROM codes query, codes other
    WHERE query.vec_id % 100 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, vec_id, apart::INT AS distance,
       row_number() OVER (PARTITION BY query_id ORDER BY apart, vec_id)::INT AS rank
FROM distances
QUALIFY rank <= 10
"""
