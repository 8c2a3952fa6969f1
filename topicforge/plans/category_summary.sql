-- Number of distinct categories and of parsed pages.
WITH pages AS (
  SELECT TRY_CAST(line->'$.categories' AS VARCHAR[]) AS categories
  FROM category_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT (SELECT count(DISTINCT c) FROM (SELECT unnest(categories) AS c FROM pages)) AS n_categories,
       (SELECT count(*) FROM pages) AS n_pages
