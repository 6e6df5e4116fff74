-- Labelled posts per class on each side of the stratified split.
WITH s AS (
WITH d AS (SELECT DISTINCT tweet_id, sentiment FROM tweets WHERE sentiment IS NOT NULL),
c AS (SELECT sentiment, count(*) AS nc FROM d GROUP BY sentiment),
t AS (SELECT sentiment, nc, sum(nc) OVER () AS n FROM c),
q AS (SELECT *, (n * 3 + 9) // 10 AS n_test FROM t),
q2 AS (SELECT *, n - n_test AS n_train, ((n - n_test) * nc) // n AS base, ((n - n_test) * nc) % n AS rem FROM q),
q3 AS (SELECT *, n_train - sum(base) OVER () AS leftover,
              row_number() OVER (ORDER BY rem DESC, sentiment) AS rk FROM q2),
quota AS (SELECT sentiment, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS quota FROM q3),
r AS (SELECT tweet_id, sentiment,
             row_number() OVER (PARTITION BY sentiment ORDER BY md5('42:' || CAST(tweet_id AS VARCHAR)), tweet_id) - 1 AS pos
      FROM d)
SELECT r.tweet_id, r.sentiment, CASE WHEN pos < quota THEN 'train' ELSE 'test' END AS split
FROM r JOIN quota USING (sentiment)
),
per AS (SELECT split, sentiment, count(*) AS n FROM s GROUP BY ALL)
SELECT split, sentiment, n, n / sum(n) OVER (PARTITION BY split) AS share FROM per
