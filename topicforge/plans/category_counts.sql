-- Occurrences of every exact category string over the parsed pages.
WITH pages AS (
  SELECT TRY_CAST(line->'$.categories' AS VARCHAR[]) AS categories
  FROM category_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT category, count(*) AS n
FROM (SELECT unnest(categories) AS category FROM pages)
WHERE category IS NOT NULL
GROUP BY category
