-- The 2,000 most frequent terms, ranked by total occurrences then term.
WITH stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stopword_lines),
docs AS (
  SELECT coalesce(line->>'$.text', '') AS text
  FROM abstract_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
occ AS (
  SELECT unnest(list_filter(regexp_extract_all(lower(text), '[a-z0-9_]{4,}'),
                            lambda t: NOT list_contains(stop.words, t))) AS term
  FROM docs, stop
),
counts AS (SELECT term, count(*) AS term_count FROM occ GROUP BY term),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id, term, term_count
  FROM counts
)
SELECT * FROM ranked WHERE term_id < 2000
