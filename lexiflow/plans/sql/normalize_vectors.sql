-- Unit-length copies of the vocabulary vectors (NULL for a zero vector).
WITH w AS (SELECT word, min(line_no) AS first_line_no, arg_max(vector, line_no) AS vector
           FROM word_vectors GROUP BY word),
v AS (SELECT word, row_number() OVER (ORDER BY first_line_no) - 1 AS word_idx,
             CAST(vector AS DOUBLE[]) AS v FROM w),
n AS (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM v)
SELECT word, word_idx, norm, CASE WHEN norm = 0 THEN NULL ELSE list_transform(v, lambda x: x / norm) END AS unit FROM n
