-- Model cosine and human rating of each pair found in the vocabulary.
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
