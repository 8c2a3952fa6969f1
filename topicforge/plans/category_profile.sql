-- Every category with its count and 1-based rank by count, then category.
WITH pages AS (
  SELECT TRY_CAST(line->'$.categories' AS VARCHAR[]) AS categories
  FROM category_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
counts AS (
  SELECT category, count(*) AS n
  FROM (SELECT unnest(categories) AS category FROM pages)
  WHERE category IS NOT NULL
  GROUP BY category
)
SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank FROM counts
