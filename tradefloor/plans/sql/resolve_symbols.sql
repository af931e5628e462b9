WITH pieces AS (
  SELECT DISTINCT category, upper(trim(piece)) AS piece
  FROM (SELECT category, unnest(string_split(entry, ',')) AS piece FROM universe) u
  WHERE length(trim(piece)) > 0
),
listed AS (SELECT DISTINCT symbol FROM bars)
SELECT p.category, p.piece, coalesce(a.symbol, b.symbol) AS symbol
FROM pieces p
LEFT JOIN listed a ON a.symbol = CASE WHEN p.piece LIKE '%.JK' THEN p.piece ELSE p.piece || '.JK' END
LEFT JOIN listed b ON b.symbol = p.piece
