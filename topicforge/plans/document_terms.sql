-- Ordered terms of every parsed document: lower-cased runs of [a-z0-9_] of length 4+, minus stop words.
WITH stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stopword_lines),
docs AS (
  SELECT line_id, coalesce(line->>'$.text', '') AS text
  FROM abstract_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
terms AS (
  SELECT line_id,
         list_filter(regexp_extract_all(lower(text), '[a-z0-9_]{4,}'),
                     lambda t: NOT list_contains(stop.words, t)) AS terms
  FROM docs, stop
)
SELECT line_id, terms, len(terms) AS n_terms FROM terms
