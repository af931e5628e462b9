WITH s AS ({scored_standin}),
c AS (
  SELECT symbol,
         count(*) FILTER (WHERE prob_up > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE prob_up > 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE prob_up <= 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE prob_up <= 0.5 AND label = 1) AS fn
  FROM s GROUP BY symbol
),
m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c
)
SELECT symbol, tp, fp, tn, fn, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM m
