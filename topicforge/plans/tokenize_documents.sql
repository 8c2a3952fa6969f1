-- Lower-cased runs of [a-z0-9_] of length 4 or more of every parsed document.
SELECT line_id, regexp_extract_all(lower(coalesce(line->>'$.text', '')), '[a-z0-9_]{4,}') AS tokens
FROM abstract_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
