-- Data-quality counts of the raw feed.
WITH d AS (SELECT DISTINCT * FROM tweets)
SELECT 'rows' AS "check", (SELECT count(*) FROM tweets) AS n
UNION ALL SELECT 'distinct_tweets', (SELECT count(*) FROM d)
UNION ALL SELECT 'repeated_copies', (SELECT count(*) FROM tweets) - (SELECT count(*) FROM d)
UNION ALL SELECT 'null_sentiment', (SELECT count(*) FROM d WHERE sentiment IS NULL)
UNION ALL SELECT 'bad_sentiment', (SELECT count(*) FROM d WHERE sentiment IS NOT NULL AND sentiment NOT IN (0, 1))
UNION ALL SELECT 'null_text', (SELECT count(*) FROM d WHERE sentiment_text IS NULL)
UNION ALL SELECT 'blank_text', (SELECT count(*) FROM d WHERE sentiment_text IS NOT NULL
                                 AND regexp_replace(sentiment_text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') = '')
UNION ALL SELECT 'null_posted_at', (SELECT count(*) FROM d WHERE posted_at IS NULL)
UNION ALL SELECT 'late', (SELECT count(*) FROM d WHERE ingested_at > posted_at + INTERVAL 1 HOUR)
UNION ALL SELECT 'ingested_before_posted', (SELECT count(*) FROM d WHERE ingested_at < posted_at)
