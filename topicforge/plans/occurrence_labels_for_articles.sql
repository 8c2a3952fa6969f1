-- Every article with the 20 commonest terms of its cluster, [] for a cluster with no term.
WITH counts AS (
  SELECT cluster, term, count(*) AS n
  FROM (SELECT cluster, unnest(terms) AS term FROM scored_articles)
  GROUP BY cluster, term
),
ranked AS (
  SELECT cluster, term, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, term) AS rank FROM counts
),
labels AS (
  SELECT cluster, list(term ORDER BY rank) AS topic_words FROM ranked WHERE rank <= 20 GROUP BY cluster
)
SELECT a.doc_id, a.title, a.cluster, coalesce(l.topic_words, CAST([] AS VARCHAR[])) AS topic_words
FROM scored_articles a LEFT JOIN labels l ON a.cluster = l.cluster
