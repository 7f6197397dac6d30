-- Every label x prediction cell of the class list, zeros included, per run, checkpoint and split.
WITH d AS (SELECT DISTINCT * FROM predictions),
g AS (SELECT DISTINCT run_id, ckpt_tag, split FROM d),
c AS (SELECT run_id, ckpt_tag, split, label, prediction, count(*) AS n
      FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL
      GROUP BY run_id, ckpt_tag, split, label, prediction),
grid AS (SELECT g.run_id, g.ckpt_tag, g.split, l.label, p.label AS prediction
         FROM g, class_list l, class_list p)
SELECT grid.run_id, grid.ckpt_tag, grid.split, grid.label::INTEGER AS label, grid.prediction::INTEGER AS prediction,
       coalesce(c.n, 0)::BIGINT AS n
FROM grid LEFT JOIN c USING (run_id, ckpt_tag, split, label, prediction)
