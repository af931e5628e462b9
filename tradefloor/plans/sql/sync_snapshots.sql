WITH rows AS (SELECT DISTINCT collection, version, record_id, payload FROM snapshots),
complete AS (SELECT collection, max(version) AS version FROM rows WHERE record_id IS NULL GROUP BY collection)
SELECT r.collection, r.record_id, r.version, r.payload
FROM rows r JOIN complete c USING (collection, version) WHERE r.record_id IS NOT NULL
