-- Occurrences of each term in each document with more than 20 terms, with the term's corpus rank.
WITH stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stopword_lines),
docs AS (
  SELECT line_id, coalesce(line->>'$.text', '') AS text
  FROM abstract_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
terms AS (
  SELECT line_id, list_filter(regexp_extract_all(lower(text), '[a-z0-9_]{4,}'),
                              lambda t: NOT list_contains(stop.words, t)) AS terms
  FROM docs, stop
),
occ AS (SELECT line_id, len(terms) AS n_terms, unnest(terms) AS term FROM terms),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INTEGER) AS term_id
  FROM occ GROUP BY term
)
SELECT o.line_id, v.term_id, o.term, count(*) AS n
FROM occ o JOIN vocab v ON o.term = v.term
WHERE o.n_terms > 20
GROUP BY o.line_id, v.term_id, o.term
