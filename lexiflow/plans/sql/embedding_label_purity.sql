-- Share of the five nearest neighbours carrying the query label, per label.
WITH k AS (
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE embedding IS NOT NULL AND list_max(list_transform(embedding, lambda x: abs(x))) > 0),
n AS (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM e),
scored AS (SELECT a.vec_id, b.vec_id AS neighbor_id, list_dot_product(a.v, b.v) / (a.norm * b.norm) AS sim,
                  a.label = b.label AS same_label
           FROM n a JOIN n b ON a.vec_id <> b.vec_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY sim DESC, neighbor_id) AS rank FROM scored)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sim AS similarity, same_label FROM ranked WHERE rank <= 5
)
SELECT e.label, count(DISTINCT k.vec_id) AS n_vectors, count(k.same_label) AS n_pairs,
       avg(CAST(k.same_label AS DOUBLE)) AS purity
FROM k JOIN embeddings e ON e.vec_id = k.vec_id
WHERE e.label IS NOT NULL
GROUP BY e.label
