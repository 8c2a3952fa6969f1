-- Index of the largest topic weight (ties to the lowest), null for empty or all-zero mixtures.
SELECT doc_id,
       CASE WHEN len(topic_distribution) > 0 AND list_bool_or(list_transform(topic_distribution, lambda x: x <> 0))
            THEN CAST(list_position(topic_distribution, list_max(topic_distribution)) - 1 AS INTEGER) END AS topic,
       CASE WHEN len(topic_distribution) > 0 AND list_bool_or(list_transform(topic_distribution, lambda x: x <> 0))
            THEN list_max(topic_distribution) END AS weight
FROM scored_articles
