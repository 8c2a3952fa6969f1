-- Lines that are not exactly one JSON object, unchanged.
SELECT line_id, line
FROM abstract_lines
WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
