-- Full per-batch history of each run in runs: metrics, running means, epoch position and checkpoint tag.
WITH k AS (SELECT DISTINCT * FROM train_log WHERE rows > 0),
n AS (SELECT *, row_number() OVER w AS batch_no,
             avg(accuracy) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS smooth_accuracy,
             avg(loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS smooth_loss
      FROM k
      WINDOW w AS (PARTITION BY run_id ORDER BY batch_time NULLS FIRST, rows NULLS FIRST, accuracy NULLS FIRST,
                   loss NULLS FIRST, precision NULLS FIRST, recall NULLS FIRST, f1 NULLS FIRST)),
r AS (SELECT run_id, model_name, ckpt_interval, ckpt_interval_batch,
             CASE WHEN batch_size > 0 THEN ceil(num_samples / batch_size)::BIGINT END AS b FROM runs),
e AS (SELECT n.*, r.model_name, (n.batch_no - 1) % r.b + 1 AS kk, n.batch_no // r.b AS ee, r.b,
             r.ckpt_interval, r.ckpt_interval_batch
      FROM n JOIN r USING (run_id))
SELECT run_id, model_name, batch_no::BIGINT AS batch_no, batch_time, rows, ee::BIGINT AS epoch,
       kk::BIGINT AS batch_in_epoch, accuracy, loss, precision, recall, f1, smooth_accuracy, smooth_loss,
       CASE WHEN kk = b AND ckpt_interval > 0 AND ee % ckpt_interval = 0 THEN 'epoch-' || ee
            WHEN ckpt_interval_batch > 0 AND kk % ckpt_interval_batch = 0 THEN 'epoch-' || ee || '-batch-' || kk
       END AS tag
FROM e
