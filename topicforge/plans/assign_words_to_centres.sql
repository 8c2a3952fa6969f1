-- Each word's most similar centre by cosine, ties to the highest cluster id.
WITH pairs AS (
  SELECT w.word, c.cluster, w.vector AS a, c.center AS b,
         sqrt(list_sum(list_transform(w.vector, lambda x: x * x))) AS na,
         sqrt(list_sum(list_transform(c.center, lambda x: x * x))) AS nb
  FROM word_vectors w CROSS JOIN kmeans_centres c
),
sims AS (
  SELECT word, cluster,
         CASE WHEN len(a) = len(b) AND na > 0 AND nb > 0
              THEN greatest(-1.0, least(1.0, list_sum(list_transform(range(1, len(a) + 1), lambda i: a[i] * b[i])) / (na * nb))) END AS similarity
  FROM pairs
)
SELECT word, cluster, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, cluster DESC) AS r
  FROM sims WHERE similarity IS NOT NULL
) WHERE r = 1
