-- Lines that are exactly one JSON object, with their title and text.
SELECT line_id, line->>'$.title' AS title, line->>'$.text' AS text
FROM abstract_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
