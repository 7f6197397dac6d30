-- Distinct rows per run, checkpoint and scoring batch.
SELECT run_id, ckpt_tag, batch_id, count(*)::BIGINT AS n
FROM (SELECT DISTINCT * FROM predictions)
GROUP BY run_id, ckpt_tag, batch_id
