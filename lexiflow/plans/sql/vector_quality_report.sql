-- Repeated words, zero vectors and capitalised twins of the vector file.
WITH w AS (SELECT word, count(*) AS n_lines, arg_max(vector, line_no) AS vector FROM word_vectors GROUP BY word)
SELECT word, 'repeated' AS issue, n_lines FROM w WHERE n_lines >= 2
UNION ALL
SELECT word, 'zero_vector', n_lines FROM w WHERE list_max(list_transform(vector, lambda x: abs(x))) = 0
UNION ALL
SELECT word, 'case_twin', n_lines FROM w WHERE lower(word) <> word AND lower(word) IN (SELECT word FROM w)
