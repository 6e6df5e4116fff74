-- Posts per hashtag and the positive share among labelled ones.
WITH d AS (SELECT DISTINCT tweet_id, sentiment, sentiment_text FROM tweets),
tags AS (SELECT tweet_id, sentiment,
                unnest(list_distinct(regexp_extract_all(
                  regexp_replace(lower(sentiment_text), '(?:http|www)[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '#[\p{L}\p{N}_]+'))) AS hashtag
         FROM d)
SELECT hashtag, count(*) AS n_tweets, count(sentiment) AS n_labelled, avg(sentiment) AS positive_share
FROM tags GROUP BY hashtag
