WITH b AS ({conformed_bars} ),
p AS (SELECT symbol, date, close FROM b WHERE close IS NOT NULL),
base AS (SELECT symbol, max(CASE WHEN date = (SELECT min(date) FROM p) THEN close END) AS bc FROM p GROUP BY symbol),
last AS (
  SELECT p.symbol, max(CASE WHEN p.date = (SELECT max(date) FROM p) THEN (p.close / base.bc - 1) * 100 END) AS perf
  FROM p JOIN base USING (symbol) GROUP BY p.symbol
)
SELECT symbol, perf, CAST(row_number() OVER (ORDER BY perf DESC NULLS LAST, symbol ASC) AS INTEGER) AS rank FROM last
