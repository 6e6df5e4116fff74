-- Vocabulary size, line count and the common vector width.
SELECT count(DISTINCT word) AS n_words, count(*) AS n_lines, CAST(min(len(vector)) AS INTEGER) AS dimension
FROM word_vectors
