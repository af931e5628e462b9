WITH rows AS (SELECT DISTINCT collection, version, record_id, payload FROM snapshots),
vers AS (
  SELECT collection, version, count(record_id) AS n FROM rows GROUP BY collection, version
  HAVING count(*) FILTER (WHERE record_id IS NULL) > 0
),
linked AS (
  SELECT collection, version, n,
         lag(version) OVER (PARTITION BY collection ORDER BY version) AS prev,
         coalesce(lag(n) OVER (PARTITION BY collection ORDER BY version), 0) AS prev_n
  FROM vers
),
matched AS (
  SELECT l.collection, l.version, count(p.record_id) AS m
  FROM linked l
  JOIN rows r ON r.collection = l.collection AND r.version = l.version AND r.record_id IS NOT NULL
  LEFT JOIN rows p ON p.collection = l.collection AND p.version = l.prev AND p.record_id = r.record_id AND p.payload = r.payload
  GROUP BY l.collection, l.version
)
SELECT collection, count(*) AS versions, count(*) FILTER (WHERE n <> prev_n OR coalesce(m, 0) <> n) AS changes
FROM linked LEFT JOIN matched USING (collection, version)
GROUP BY collection
