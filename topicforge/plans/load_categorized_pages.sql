-- Lines that are exactly one JSON object, with title and categories.
SELECT line_id, line->>'$.title' AS title, TRY_CAST(line->'$.categories' AS VARCHAR[]) AS categories
FROM category_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
