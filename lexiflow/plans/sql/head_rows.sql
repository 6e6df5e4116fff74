-- The first 200 distinct posts in arrival order.
SELECT tweet_id, sentiment, sentiment_text, timezone('UTC', ingested_at) AS ingested_at
FROM (SELECT DISTINCT * FROM tweets)
ORDER BY 4, tweet_id
LIMIT 200
