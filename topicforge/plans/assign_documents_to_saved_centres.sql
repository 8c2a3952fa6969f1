-- Nearest saved centre (Euclidean, ties to the lowest id) of every document with more than 20 terms.
WITH stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stopword_lines),
dim AS (SELECT min(len(center)) AS d FROM kmeans_centres),
docs AS (
  SELECT line_id, coalesce(line->>'$.text', '') AS text
  FROM abstract_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
terms AS (
  SELECT line_id, list_filter(regexp_extract_all(lower(text), '[a-z0-9_]{4,}'),
                              lambda t: NOT list_contains(stop.words, t)) AS terms
  FROM docs, stop
),
long AS (SELECT line_id, len(terms) AS n_terms, terms FROM terms WHERE len(terms) > 20),
occ AS (SELECT line_id, unnest(terms) AS term FROM long),
known AS (SELECT word, vector FROM word_vectors, dim WHERE len(vector) = dim.d),
hits AS (SELECT o.line_id, k.vector FROM occ o JOIN known k ON o.term = k.word),
pos AS (SELECT line_id, unnest(vector) AS v, unnest(range(1, len(vector) + 1)) AS i FROM hits),
sums AS (SELECT line_id, i, sum(v) AS s FROM pos GROUP BY line_id, i),
emb AS (SELECT line_id, list(s ORDER BY i) AS sv FROM sums GROUP BY line_id),
points AS (
  SELECT l.line_id,
         CASE WHEN e.sv IS NULL THEN list_transform(range(dim.d), lambda x: 0.0)
              ELSE list_transform(e.sv, lambda x: x / l.n_terms) END AS p
  FROM long l CROSS JOIN dim LEFT JOIN emb e ON l.line_id = e.line_id
),
dists AS (
  SELECT pt.line_id, c.cluster,
         sqrt(list_sum(list_transform(range(1, len(pt.p) + 1), lambda i: (pt.p[i] - c.center[i]) * (pt.p[i] - c.center[i])))) AS distance
  FROM points pt CROSS JOIN kmeans_centres c
  WHERE len(pt.p) = len(c.center)
)
SELECT line_id, cluster, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY distance, cluster) AS r FROM dists
) WHERE r = 1
