-- The 20 accounts with the most distinct posts and their share of the feed.
WITH d AS (SELECT DISTINCT tweet_id, author FROM tweets),
per AS (SELECT author, count(*) AS n_tweets FROM d GROUP BY author),
tot AS (SELECT count(*) AS n FROM d)
SELECT CAST(row_number() OVER (ORDER BY n_tweets DESC, author) AS INTEGER) AS rank,
       author, n_tweets, n_tweets / tot.n AS share
FROM per, tot
QUALIFY rank <= 20
ORDER BY rank
