-- The first 20 articles by doc_id of every dominant topic.
WITH topics AS (
  SELECT doc_id, title,
         CASE WHEN len(topic_distribution) > 0 AND list_bool_or(list_transform(topic_distribution, lambda x: x <> 0))
              THEN CAST(list_position(topic_distribution, list_max(topic_distribution)) - 1 AS INTEGER) END AS topic
  FROM scored_articles
)
SELECT * FROM (
  SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY doc_id) AS INTEGER) AS rank, doc_id, title
  FROM topics WHERE topic IS NOT NULL
) WHERE rank <= 20
