WITH rows AS (SELECT DISTINCT collection, version, record_id, payload FROM snapshots),
complete AS (SELECT collection, max(version) AS version FROM rows WHERE record_id IS NULL GROUP BY collection),
cur AS (SELECT r.* FROM rows r JOIN complete c USING (collection, version) WHERE r.record_id IS NOT NULL)
SELECT count(*) FILTER (WHERE collection = 'products') AS products,
       count(*) FILTER (WHERE collection = 'orders' AND json_extract_string(payload, '$.status') = 'pending') AS pending_orders,
       count(*) FILTER (WHERE collection = 'customers') AS customers
FROM cur
