-- Epoch and position within the epoch of each distinct non-empty tick of a run in runs.
WITH k AS (SELECT DISTINCT * FROM train_log WHERE rows > 0),
n AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY batch_time NULLS FIRST, rows NULLS FIRST,
             accuracy NULLS FIRST, loss NULLS FIRST, precision NULLS FIRST, recall NULLS FIRST,
             f1 NULLS FIRST) AS batch_no
      FROM k),
r AS (SELECT run_id, CASE WHEN batch_size > 0 THEN ceil(num_samples / batch_size)::BIGINT END AS b FROM runs)
SELECT n.run_id, n.batch_no::BIGINT AS batch_no, n.batch_time, n.rows,
       ((n.batch_no - 1) % r.b + 1)::BIGINT AS batch_in_epoch, (n.batch_no // r.b)::BIGINT AS epoch
FROM n JOIN r USING (run_id)
