-- Tokens without exact stop-word matches, order and repeats kept.
WITH tok AS (
SELECT DISTINCT tweet_id,
       coalesce(regexp_extract_all(
         regexp_replace(regexp_replace(regexp_replace(lower(sentiment_text), '(?:http|www)[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'),
                        '[@#][\p{L}\p{N}_]+', '', 'g'), '[[:punct:]]', '', 'g'),
         '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), []) AS tokens
FROM tweets
), sw AS (SELECT list(word) AS words FROM stop_words)
SELECT tweet_id, list_filter(tokens, lambda t: NOT list_contains(sw.words, t)) AS tokens FROM tok, sw
