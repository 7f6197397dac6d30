-- Macro and support-weighted precision per run, checkpoint and split.
WITH d AS (SELECT DISTINCT * FROM predictions),
g AS (SELECT DISTINCT run_id, ckpt_tag, split FROM d),
k AS (SELECT * FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL),
cls AS (SELECT run_id, ckpt_tag, split, label AS c FROM k
        UNION SELECT run_id, ckpt_tag, split, prediction AS c FROM k),
tp AS (SELECT run_id, ckpt_tag, split, label AS c, count(*) FILTER (WHERE label = prediction) AS tp,
              count(*) AS support
       FROM k GROUP BY run_id, ckpt_tag, split, label),
pr AS (SELECT run_id, ckpt_tag, split, prediction AS c, count(*) AS predicted
       FROM k GROUP BY run_id, ckpt_tag, split, prediction),
pc AS (SELECT cls.run_id, cls.ckpt_tag, cls.split, cls.c,
              coalesce(tp.tp, 0) AS tp, coalesce(tp.support, 0) AS support, coalesce(pr.predicted, 0) AS predicted
       FROM cls LEFT JOIN tp USING (run_id, ckpt_tag, split, c) LEFT JOIN pr USING (run_id, ckpt_tag, split, c)),
n AS (SELECT run_id, ckpt_tag, split, count(*) AS n FROM k GROUP BY run_id, ckpt_tag, split),
agg AS (SELECT pc.run_id, pc.ckpt_tag, pc.split,
               avg(CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END) AS macro,
               sum(CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END * support) / max(n.n) AS weighted
        FROM pc JOIN n USING (run_id, ckpt_tag, split)
        GROUP BY pc.run_id, pc.ckpt_tag, pc.split)
SELECT g.run_id, g.ckpt_tag, g.split,
       coalesce(agg.macro, 0.0) AS precision_macro, coalesce(agg.weighted, 0.0) AS precision_weighted
FROM g LEFT JOIN agg USING (run_id, ckpt_tag, split)
