-- Lower-cased text of every distinct post.
SELECT DISTINCT tweet_id, lower(sentiment_text) AS text FROM tweets
