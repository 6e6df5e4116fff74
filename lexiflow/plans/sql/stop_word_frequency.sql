-- How often each stop word occurs among post tokens, and in how many posts.
WITH tok AS (
SELECT DISTINCT tweet_id,
       coalesce(regexp_extract_all(
         regexp_replace(regexp_replace(regexp_replace(lower(sentiment_text), '(?:http|www)[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'),
                        '[@#][\p{L}\p{N}_]+', '', 'g'), '[[:punct:]]', '', 'g'),
         '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), []) AS tokens
FROM tweets
), u AS (SELECT tweet_id, unnest(tokens) AS word FROM tok),
per_post AS (SELECT word, tweet_id, count(*) AS k FROM u WHERE word IN (SELECT word FROM stop_words) GROUP BY ALL),
per_word AS (SELECT word, sum(k) AS n, count(*) AS n_tweets FROM per_post GROUP BY word)
SELECT s.word, CAST(coalesce(n, 0) AS BIGINT) AS n, CAST(coalesce(n_tweets, 0) AS BIGINT) AS n_tweets
FROM (SELECT DISTINCT word FROM stop_words) s LEFT JOIN per_word USING (word)
