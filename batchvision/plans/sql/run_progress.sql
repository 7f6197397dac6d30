-- How far each run got: distinct non-empty batches, samples, epochs, empty and replayed ticks, last tick.
WITH d AS (SELECT run_id, batch_time, rows, accuracy, loss, precision, recall, f1, count(*) AS copies
           FROM train_log GROUP BY ALL),
p AS (SELECT run_id, count(*) FILTER (WHERE rows > 0) AS batches,
             coalesce(sum(rows) FILTER (WHERE rows > 0), 0) AS samples,
             count(*) FILTER (WHERE rows = 0) AS empty_ticks, sum(copies - 1) AS replayed,
             max(batch_time) AS last_batch_time
      FROM d GROUP BY run_id),
r AS (SELECT run_id, model_name, CASE WHEN batch_size > 0 THEN ceil(num_samples / batch_size)::BIGINT END AS b
      FROM runs)
SELECT r.run_id, r.model_name, coalesce(p.batches, 0)::BIGINT AS batches, coalesce(p.samples, 0)::BIGINT AS samples,
       (coalesce(p.batches, 0) // r.b)::BIGINT AS epochs_done,
       coalesce(coalesce(p.batches, 0) % r.b <> 0, false) AS mid_epoch,
       coalesce(p.empty_ticks, 0)::BIGINT AS empty_ticks, coalesce(p.replayed, 0)::BIGINT AS replayed,
       p.last_batch_time
FROM r LEFT JOIN p USING (run_id)
