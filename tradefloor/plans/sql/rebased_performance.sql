WITH b AS ({conformed_bars} ),
p AS (SELECT symbol, date, close FROM b WHERE close IS NOT NULL),
d0 AS (SELECT min(date) AS d0 FROM p),
base AS (SELECT symbol, max(CASE WHEN date = (SELECT d0 FROM d0) THEN close END) AS bc FROM p GROUP BY symbol)
SELECT p.symbol, p.date, (p.close / base.bc - 1) * 100 AS perf FROM p JOIN base USING (symbol)
