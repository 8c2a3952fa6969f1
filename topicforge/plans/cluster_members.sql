-- The first 20 articles of each cluster by doc_id.
SELECT * FROM (
  SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY doc_id) AS INTEGER) AS rank, doc_id, title
  FROM scored_articles
) WHERE rank <= 20
