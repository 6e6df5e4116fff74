-- Distinct posts per UTC posting day and sentiment, with the late arrivals.
WITH d AS (SELECT DISTINCT * FROM tweets WHERE posted_at IS NOT NULL)
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, sentiment,
       count(*) AS n_tweets,
       count(*) FILTER (WHERE ingested_at > posted_at + INTERVAL 1 HOUR) AS n_late
FROM d
GROUP BY ALL
