-- Mean clipped cross-entropy of the true class per run, checkpoint and split.
WITH d AS (SELECT DISTINCT * FROM predictions),
g AS (SELECT DISTINCT run_id, ckpt_tag, split FROM d),
a AS (SELECT run_id, ckpt_tag, split, count(*) AS n,
             avg(-ln(least(greatest(coalesce(probability[label + 1], 0.0), 1e-15), 1 - 1e-15))) AS loss
      FROM d WHERE label IS NOT NULL AND probability IS NOT NULL
      GROUP BY run_id, ckpt_tag, split)
SELECT g.run_id, g.ckpt_tag, g.split, coalesce(a.n, 0)::BIGINT AS n, coalesce(a.loss, 0.0) AS loss
FROM g LEFT JOIN a USING (run_id, ckpt_tag, split)
