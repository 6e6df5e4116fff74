-- Cosine of source and target of every in-vocabulary relation line.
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
)
SELECT r.relation, r.pair_idx, r.source, r.target,
       CASE WHEN list_max(list_transform(a.vector, lambda x: abs(x))) = 0 OR list_max(list_transform(b.vector, lambda x: abs(x))) = 0 THEN NULL
            ELSE list_dot_product(a.vector, b.vector) / (sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector))) END AS cosine
FROM rel r JOIN vocab a ON a.word = r.source JOIN vocab b ON b.word = r.target
