-- Euclidean distance of every word vector to every centre; null when lengths differ.
SELECT w.word, c.cluster,
       CASE WHEN len(w.vector) = len(c.center)
            THEN sqrt(list_sum(list_transform(range(1, len(w.vector) + 1),
                                              lambda i: (w.vector[i] - c.center[i]) * (w.vector[i] - c.center[i])))) END AS distance
FROM word_vectors w CROSS JOIN kmeans_centres c
