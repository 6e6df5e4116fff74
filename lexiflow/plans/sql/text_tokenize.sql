-- Tokens of punctuation-free text, split on Unicode white space.
SELECT DISTINCT tweet_id,
       coalesce(regexp_extract_all(
         regexp_replace(regexp_replace(regexp_replace(lower(sentiment_text), '(?:http|www)[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'),
                        '[@#][\p{L}\p{N}_]+', '', 'g'), '[[:punct:]]', '', 'g'),
         '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), []) AS tokens
FROM tweets
