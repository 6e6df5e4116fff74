-- Target vector b - a + c of every question whose a, b and c have vectors.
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
done AS (SELECT 1)
SELECT relation, i, j, target FROM t
