-- Rated pairs with both words lower-cased; records with a missing field left out.
SELECT row_no, lower(word1) AS word1, lower(word2) AS word2, score AS gold
FROM word_pairs WHERE word1 IS NOT NULL AND word2 IS NOT NULL AND score IS NOT NULL
