-- Per-class support, predictions, true positives, precision, recall and F1 for every class of the class list.
WITH d AS (SELECT DISTINCT * FROM predictions),
g AS (SELECT DISTINCT run_id, ckpt_tag, split FROM d),
k AS (SELECT * FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL),
s AS (SELECT g.run_id, g.ckpt_tag, g.split, cl.label, cl.class_name,
             (SELECT count(*) FROM k WHERE k.run_id = g.run_id AND k.ckpt_tag = g.ckpt_tag AND k.split = g.split
                AND k.label = cl.label) AS support,
             (SELECT count(*) FROM k WHERE k.run_id = g.run_id AND k.ckpt_tag = g.ckpt_tag AND k.split = g.split
                AND k.prediction = cl.label) AS predicted,
             (SELECT count(*) FROM k WHERE k.run_id = g.run_id AND k.ckpt_tag = g.ckpt_tag AND k.split = g.split
                AND k.label = cl.label AND k.prediction = cl.label) AS tp
      FROM g, class_list cl)
SELECT run_id, ckpt_tag, split, label::INTEGER AS label, class_name,
       support::BIGINT AS support, predicted::BIGINT AS predicted, tp::BIGINT AS tp,
       CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
       CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
       CASE WHEN support + predicted > 0 THEN 2 * tp / (support + predicted) ELSE 0.0 END AS f1
FROM s
