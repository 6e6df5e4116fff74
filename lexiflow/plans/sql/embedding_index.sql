-- Distinct words numbered from 0 in first-seen order.
WITH w AS (SELECT word, min(line_no) AS first_line_no, count(*) AS n_lines FROM word_vectors GROUP BY word)
SELECT word, row_number() OVER (ORDER BY first_line_no) - 1 AS word_idx, first_line_no, n_lines FROM w
