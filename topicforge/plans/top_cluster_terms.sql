-- Each cluster's 20 commonest terms, ties by term.
WITH counts AS (
  SELECT cluster, term, count(*) AS n
  FROM (SELECT cluster, unnest(terms) AS term FROM scored_articles)
  GROUP BY cluster, term
)
SELECT * FROM (
  SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
  FROM counts
) WHERE rank <= 20
