-- Running mean of each metric over a run's distinct non-empty ticks, in batch_time order.
WITH k AS (SELECT DISTINCT * FROM train_log WHERE rows > 0),
n AS (SELECT *, row_number() OVER w AS batch_no,
             avg(accuracy) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS smooth_accuracy,
             avg(loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS smooth_loss,
             avg(precision) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS smooth_precision,
             avg(recall) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS smooth_recall,
             avg(f1) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS smooth_f1
      FROM k
      WINDOW w AS (PARTITION BY run_id ORDER BY batch_time NULLS FIRST, rows NULLS FIRST, accuracy NULLS FIRST,
                   loss NULLS FIRST, precision NULLS FIRST, recall NULLS FIRST, f1 NULLS FIRST))
SELECT run_id, batch_no::BIGINT AS batch_no, batch_time, smooth_accuracy, smooth_loss, smooth_precision,
       smooth_recall, smooth_f1
FROM n
