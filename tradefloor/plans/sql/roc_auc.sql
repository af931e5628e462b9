WITH s AS ({scored_standin}),
r AS (
  SELECT symbol, label,
         rank() OVER (PARTITION BY symbol ORDER BY prob_up) + (count(*) OVER (PARTITION BY symbol, prob_up) - 1) / 2.0 AS mid_rank
  FROM s
),
a AS (
  SELECT symbol, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         sum(mid_rank) FILTER (WHERE label = 1) AS rank_sum
  FROM r GROUP BY symbol
)
SELECT symbol, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM a
