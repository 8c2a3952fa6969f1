-- Parsed documents with more than 20 terms, with their terms.
WITH stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stopword_lines),
docs AS (
  SELECT line_id, line->>'$.title' AS title, line->>'$.text' AS text
  FROM abstract_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
terms AS (
  SELECT line_id, title, text,
         list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]{4,}'),
                     lambda t: NOT list_contains(stop.words, t)) AS terms
  FROM docs, stop
)
SELECT line_id, title, text, terms FROM terms WHERE len(terms) > 20
