-- Pair words without a vector and the records they cost.
WITH vocab AS (
  SELECT word, row_number() OVER (ORDER BY first_line_no) - 1 AS word_idx, CAST(vector AS DOUBLE[]) AS vector
  FROM (SELECT word, min(line_no) AS first_line_no, arg_max(vector, line_no) AS vector FROM word_vectors GROUP BY word)
),
pairs AS (SELECT row_no, lower(word1) AS word1, lower(word2) AS word2 FROM word_pairs
          WHERE word1 IS NOT NULL AND word2 IS NOT NULL AND score IS NOT NULL),
words AS (SELECT DISTINCT row_no, unnest([word1, word2]) AS word FROM pairs)
SELECT word, count(*) AS n_records FROM words WHERE word NOT IN (SELECT word FROM vocab) GROUP BY word
