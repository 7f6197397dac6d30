-- The five reported metrics per run, checkpoint and split, pooled over distinct rows.
WITH d AS (SELECT DISTINCT * FROM predictions),
g AS (SELECT DISTINCT run_id, ckpt_tag, split FROM d),
mn AS (SELECT run_id, min(model_name) AS model_name FROM d GROUP BY run_id),
k AS (SELECT * FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL),
n AS (SELECT run_id, ckpt_tag, split, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct FROM k GROUP BY run_id, ckpt_tag, split),
lo AS (SELECT run_id, ckpt_tag, split, avg(-ln(least(greatest(coalesce(probability[label + 1], 0.0), 1e-15), 1 - 1e-15))) AS loss
       FROM d WHERE label IS NOT NULL AND probability IS NOT NULL GROUP BY run_id, ckpt_tag, split),
cls AS (SELECT run_id, ckpt_tag, split, label AS c FROM k UNION SELECT run_id, ckpt_tag, split, prediction AS c FROM k),
tp AS (SELECT run_id, ckpt_tag, split, label AS c, count(*) FILTER (WHERE label = prediction) AS tp, count(*) AS support
       FROM k GROUP BY run_id, ckpt_tag, split, label),
pr AS (SELECT run_id, ckpt_tag, split, prediction AS c, count(*) AS predicted FROM k GROUP BY run_id, ckpt_tag, split, prediction),
pc AS (SELECT cls.*, coalesce(tp.tp, 0) AS tp, coalesce(tp.support, 0) AS support,
              coalesce(pr.predicted, 0) AS predicted
       FROM cls LEFT JOIN tp USING (run_id, ckpt_tag, split, c) LEFT JOIN pr USING (run_id, ckpt_tag, split, c)),
agg AS (SELECT run_id, ckpt_tag, split,
               avg(CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END) AS precision,
               avg(CASE WHEN support > 0 THEN tp / support ELSE 0.0 END) AS recall,
               avg(CASE WHEN support + predicted > 0 THEN 2 * tp / (support + predicted) ELSE 0.0 END) AS f1
        FROM pc GROUP BY run_id, ckpt_tag, split)
SELECT g.run_id, g.ckpt_tag, g.split, m.model_name, coalesce(n.n, 0)::BIGINT AS n,
       CASE WHEN coalesce(n.n, 0) > 0 THEN n.correct / n.n ELSE 0.0 END AS accuracy,
       coalesce(lo.loss, 0.0) AS loss, coalesce(agg.precision, 0.0) AS precision,
       coalesce(agg.recall, 0.0) AS recall, coalesce(agg.f1, 0.0) AS f1
FROM g JOIN mn m USING (run_id) LEFT JOIN n USING (run_id, ckpt_tag, split) LEFT JOIN lo USING (run_id, ckpt_tag, split) LEFT JOIN agg USING (run_id, ckpt_tag, split)
