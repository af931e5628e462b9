WITH r AS (
  SELECT upper(c.code) AS code, s.id AS staff_id, c.usage_limit,
         row_number() OVER (PARTITION BY upper(c.code) ORDER BY s.created_at, s.id) AS rn
  FROM staff s JOIN referral_codes c ON upper(trim(s.referral_code)) = upper(c.code)
),
a AS (
  SELECT code, count(*) FILTER (WHERE usage_limit <= 0 OR rn <= usage_limit) AS uses,
         list(staff_id ORDER BY rn) FILTER (WHERE usage_limit <= 0 OR rn <= usage_limit) AS redeemers,
         count(*) FILTER (WHERE NOT (usage_limit <= 0 OR rn <= usage_limit)) AS refused
  FROM r GROUP BY code
)
SELECT c.code, coalesce(a.uses, 0) AS uses, coalesce(a.redeemers, []) AS redeemers, coalesce(a.refused, 0) AS refused,
       c.usage_limit > 0 AND coalesce(a.uses, 0) >= c.usage_limit AS exhausted, c.used AS stored_used
FROM referral_codes c LEFT JOIN a ON a.code = upper(c.code)
