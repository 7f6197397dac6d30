-- Share of correct predictions per run, checkpoint and split over distinct rows with both classes.
WITH d AS (SELECT DISTINCT * FROM predictions),
g AS (SELECT DISTINCT run_id, ckpt_tag, split FROM d),
a AS (SELECT run_id, ckpt_tag, split, count(*) AS n,
             count(*) FILTER (WHERE label = prediction) AS correct
      FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL
      GROUP BY run_id, ckpt_tag, split)
SELECT g.run_id, g.ckpt_tag, g.split,
       coalesce(a.n, 0)::BIGINT AS n, coalesce(a.correct, 0)::BIGINT AS correct,
       CASE WHEN coalesce(a.n, 0) > 0 THEN a.correct / a.n ELSE 0.0 END AS accuracy
FROM g LEFT JOIN a USING (run_id, ckpt_tag, split)
