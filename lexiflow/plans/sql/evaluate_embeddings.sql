-- Vocabulary size, dimension, Spearman and accuracy at 1, 3 and 5 (inputs kept) as metric rows.
WITH sp AS (
WITH ps AS (
WITH vocab AS (
  SELECT word, row_number() OVER (ORDER BY first_line_no) - 1 AS word_idx, CAST(vector AS DOUBLE[]) AS vector
  FROM (SELECT word, min(line_no) AS first_line_no, arg_max(vector, line_no) AS vector FROM word_vectors GROUP BY word)
),
pairs AS (SELECT row_no, lower(word1) AS word1, lower(word2) AS word2, score AS gold FROM word_pairs
          WHERE word1 IS NOT NULL AND word2 IS NOT NULL AND score IS NOT NULL),
j AS (SELECT p.*, a.vector AS u, b.vector AS v FROM pairs p JOIN vocab a ON a.word = p.word1 JOIN vocab b ON b.word = p.word2)
SELECT row_no, word1, word2, gold,
       CASE WHEN list_max(list_transform(u, lambda x: abs(x))) = 0 OR list_max(list_transform(v, lambda x: abs(x))) = 0 THEN NULL
            ELSE list_dot_product(u, v) / (sqrt(list_dot_product(u, u)) * sqrt(list_dot_product(v, v))) END AS cosine
FROM j
), s AS (SELECT * FROM ps WHERE cosine IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY cosine) + (count(*) OVER (PARTITION BY cosine) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY gold) + (count(*) OVER (PARTITION BY gold) - 1) / 2.0 AS ry FROM s)
SELECT count(*) AS n_pairs,
       CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS spearman
FROM r
), acc AS (
WITH vocab AS (
  SELECT word, row_number() OVER (ORDER BY first_line_no) - 1 AS word_idx, CAST(vector AS DOUBLE[]) AS vector
  FROM (SELECT word, min(line_no) AS first_line_no, arg_max(vector, line_no) AS vector FROM word_vectors GROUP BY word)
),
rel AS (
WITH k AS (SELECT file_path AS relation, line_no, line_id,
                  regexp_extract_all(lower(line), '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+') AS t
           FROM analogy_lines WHERE suffix(file_path, '.txt') AND NOT contains(file_path, '/'))
SELECT relation, row_number() OVER (PARTITION BY relation ORDER BY line_no, line_id) - 1 AS pair_idx,
       t[1] AS source, t[2] AS target, line_no
FROM k WHERE len(t) = 2
),
q AS (SELECT l.relation, l.pair_idx AS i, r.pair_idx AS j, l.source AS a, l.target AS b, r.source AS c, r.target AS d
      FROM rel l JOIN rel r ON l.relation = r.relation AND l.pair_idx <> r.pair_idx),
t AS (SELECT q.*, va.word_idx AS a_idx, vb.word_idx AS b_idx, vc.word_idx AS c_idx,
             list_transform(range(1, len(va.vector) + 1), lambda k: vb.vector[k] - va.vector[k] + vc.vector[k]) AS target
      FROM q JOIN vocab va ON va.word = q.a JOIN vocab vb ON vb.word = q.b JOIN vocab vc ON vc.word = q.c),
cand AS (SELECT word, word_idx, vector, sqrt(list_dot_product(vector, vector)) AS norm FROM vocab
         WHERE list_max(list_transform(vector, lambda x: abs(x))) > 0),
tq AS (SELECT *, sqrt(list_dot_product(target, target)) AS tnorm FROM t),
scored AS (SELECT tq.relation, tq.i, tq.j, tq.d, tq.a_idx, tq.b_idx, tq.c_idx, cand.word, cand.word_idx,
                  list_dot_product(tq.target, cand.vector) / (tq.tnorm * cand.norm) AS sim
           FROM tq, cand WHERE tq.tnorm > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY relation, i, j ORDER BY sim DESC, word_idx) AS rank
           FROM scored ),
hit AS (SELECT relation, i, j, min(rank) AS r FROM ranked WHERE word = d GROUP BY ALL),
ks AS (SELECT unnest([1, 3, 5]) AS k),
total AS (SELECT count(*) AS n FROM t)
SELECT CAST(k AS INTEGER) AS k, (SELECT count(*) FROM hit WHERE r <= k) AS correct, total.n AS total,
       CASE WHEN total.n > 0 THEN (SELECT count(*) FROM hit WHERE r <= k) / total.n ELSE 0.0 END AS accuracy
FROM ks, total
)
SELECT 'vocabulary_size' AS metric, CAST((SELECT count(DISTINCT word) FROM word_vectors) AS DOUBLE) AS value
UNION ALL SELECT 'dimension', CAST((SELECT min(len(vector)) FROM word_vectors) AS DOUBLE)
UNION ALL SELECT 'spearman', (SELECT spearman FROM sp)
UNION ALL SELECT 'top1_accuracy', (SELECT accuracy FROM acc WHERE k = 1)
UNION ALL SELECT 'top3_accuracy', (SELECT accuracy FROM acc WHERE k = 3)
UNION ALL SELECT 'top5_accuracy', (SELECT accuracy FROM acc WHERE k = 5)
