-- Occurrences of every term in every cluster of the scored articles.
SELECT cluster, term, count(*) AS n
FROM (SELECT cluster, unnest(terms) AS term FROM scored_articles)
GROUP BY cluster, term
