-- Links deleted from lower-cased text.
SELECT DISTINCT tweet_id, regexp_replace(lower(sentiment_text), '(?:http|www)[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g') AS text FROM tweets
