-- Per-class report of TF-IDF Naive Bayes predicting document quality.
WITH base AS (
  SELECT d.doc_id, l.quality AS label, lower(coalesce(d.text, '')) AS text FROM documents d JOIN labels l USING (doc_id) WHERE l.quality IS NOT NULL
),
c AS (SELECT label, count(*) AS nc FROM base GROUP BY label),
t AS (SELECT label, nc, sum(nc) OVER () AS n FROM c),
q AS (SELECT *, (n * 3 + 9) // 10 AS n_test FROM t),
q2 AS (SELECT *, n - n_test AS n_train, ((n - n_test) * nc) // n AS base_q, ((n - n_test) * nc) % n AS rem FROM q),
q3 AS (SELECT *, n_train - sum(base_q) OVER () AS leftover, row_number() OVER (ORDER BY rem DESC, label) AS rk FROM q2),
quota AS (SELECT label, base_q + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS quota FROM q3),
r AS (SELECT doc_id, label, text,
             row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)), doc_id) - 1 AS pos
      FROM base),
s AS (SELECT r.doc_id, r.label, r.text, CASE WHEN pos < quota THEN 'train' ELSE 'test' END AS split
      FROM r JOIN quota USING (label)),
terms AS (SELECT doc_id, split, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}')) AS term FROM s),
counts AS (SELECT doc_id, split, term, count(*) AS cnt FROM terms GROUP BY ALL),
ntrain AS (SELECT count(*) AS n FROM s WHERE split = 'train'),
vocab AS (SELECT term, count(*) AS df FROM counts WHERE split = 'train' GROUP BY term),
vsize AS (SELECT count(*) AS v FROM vocab),
idf AS (SELECT term, ln((1 + ntrain.n) / (1 + df)) + 1 AS idf FROM vocab, ntrain),
raw AS (SELECT c.doc_id, c.split, c.term, c.cnt * idf.idf AS raw FROM counts c JOIN idf USING (term)),
w AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM raw),
classes AS (SELECT label, count(*) AS nc FROM s WHERE split = 'train' GROUP BY label),
prior AS (SELECT label, ln(nc / sum(nc) OVER ()) AS log_prior FROM classes),
fs AS (SELECT s.label, w.term, sum(w.weight) AS fsum FROM w JOIN s USING (doc_id) WHERE w.split = 'train' GROUP BY ALL),
tot AS (SELECT label, sum(fsum) AS total FROM fs GROUP BY label),
ll AS (SELECT p.label, v.term, ln(coalesce(fs.fsum, 0) + 1) - ln(coalesce(tot.total, 0) + vsize.v) AS ll
       FROM prior p CROSS JOIN vocab v CROSS JOIN vsize
       LEFT JOIN fs ON fs.label = p.label AND fs.term = v.term LEFT JOIN tot ON tot.label = p.label),
dot AS (SELECT w.doc_id, ll.label AS cls, sum(w.weight * ll.ll) AS d FROM w JOIN ll USING (term)
        WHERE w.split = 'test' GROUP BY ALL),
scores AS (SELECT s.doc_id, s.label, p.label AS cls, p.log_prior + coalesce(dot.d, 0) AS score
           FROM s CROSS JOIN prior p LEFT JOIN dot ON dot.doc_id = s.doc_id AND dot.cls = p.label
           WHERE s.split = 'test'),
pred AS (SELECT doc_id, label, cls AS prediction FROM
           (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, cls) AS rn FROM scores) WHERE rn = 1),
cnt AS (SELECT label AS t, prediction AS p, count(*) AS n FROM pred GROUP BY ALL),
labels AS (SELECT t AS l FROM cnt UNION SELECT p FROM cnt),
per AS (SELECT l, coalesce((SELECT sum(n) FROM cnt WHERE t = l), 0) AS support,
               coalesce((SELECT sum(n) FROM cnt WHERE p = l), 0) AS predicted,
               coalesce((SELECT sum(n) FROM cnt WHERE t = l AND p = l), 0) AS tp FROM labels),
m AS (SELECT l, support, tp, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m),
tt AS (SELECT sum(support) AS total, sum(tp) AS correct FROM f)
SELECT CAST(l AS VARCHAR) AS row_label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, correct / total, total FROM tt
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT total FROM tt) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / (SELECT total FROM tt), sum(recall * support) / (SELECT total FROM tt),
                 sum(f1 * support) / (SELECT total FROM tt), (SELECT total FROM tt) FROM f
