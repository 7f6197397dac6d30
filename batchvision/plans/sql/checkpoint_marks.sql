-- Batches after which a run writes a checkpoint: epoch-E at an epoch end, else epoch-E-batch-K.
WITH k AS (SELECT DISTINCT * FROM train_log WHERE rows > 0),
n AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY batch_time NULLS FIRST, rows NULLS FIRST,
             accuracy NULLS FIRST, loss NULLS FIRST, precision NULLS FIRST, recall NULLS FIRST,
             f1 NULLS FIRST) AS batch_no
      FROM k),
r AS (SELECT run_id, ckpt_interval, ckpt_interval_batch,
             CASE WHEN batch_size > 0 THEN ceil(num_samples / batch_size)::BIGINT END AS b FROM runs),
e AS (SELECT n.run_id, n.batch_no, n.batch_time, (n.batch_no - 1) % r.b + 1 AS kk, n.batch_no // r.b AS ee,
             r.b, r.ckpt_interval, r.ckpt_interval_batch
      FROM n JOIN r USING (run_id)),
t AS (SELECT run_id, batch_no, batch_time,
             CASE WHEN kk = b AND ckpt_interval > 0 AND ee % ckpt_interval = 0 THEN 'epoch-' || ee
                  WHEN ckpt_interval_batch > 0 AND kk % ckpt_interval_batch = 0 THEN 'epoch-' || ee || '-batch-' || kk
             END AS tag
      FROM e)
SELECT run_id, batch_no::BIGINT AS batch_no, batch_time, tag FROM t WHERE tag IS NOT NULL
