-- Mentions and hashtags deleted from link-free text.
SELECT DISTINCT tweet_id,
       regexp_replace(regexp_replace(lower(sentiment_text), '(?:http|www)[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'),
                      '[@#][\p{L}\p{N}_]+', '', 'g') AS text
FROM tweets
