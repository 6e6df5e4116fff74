-- One vector per distinct word: first position, last vector.
WITH w AS (SELECT word, min(line_no) AS first_line_no, arg_max(vector, line_no) AS vector
           FROM word_vectors GROUP BY word)
SELECT word, row_number() OVER (ORDER BY first_line_no) - 1 AS word_idx, vector FROM w
