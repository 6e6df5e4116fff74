-- Relation words without a vector, with the lines and questions they cost.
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
q AS (SELECT l.relation, l.pair_idx AS i, r.pair_idx AS j, l.source AS a, l.target AS b, r.source AS c
      FROM rel l JOIN rel r ON l.relation = r.relation AND l.pair_idx <> r.pair_idx),
words AS (SELECT DISTINCT w FROM (SELECT source AS w FROM rel UNION ALL SELECT target FROM rel) WHERE w NOT IN (SELECT word FROM vocab)),
lines AS (SELECT w AS word, count(*) AS n_lines FROM words JOIN rel ON rel.source = w OR rel.target = w GROUP BY w),
qs AS (SELECT w AS word, count(*) AS n_questions_skipped FROM words JOIN q ON q.a = w OR q.b = w OR q.c = w GROUP BY w)
SELECT word, n_lines, coalesce(n_questions_skipped, 0) AS n_questions_skipped FROM lines LEFT JOIN qs USING (word)
