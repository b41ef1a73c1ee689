-- Requests with resolved slot, effective n and status.
WITH r AS (
  SELECT request_id, user_id,
         CASE WHEN pid IS NULL OR regexp_replace(pid, '^[ \t]+|[ \t]+$', '', 'g') = '' THEN '430548_1007'
              ELSE regexp_replace(pid, '^[ \t]+|[ \t]+$', '', 'g') END AS slot,
         CAST(least(coalesce(n, 10), 500) AS INTEGER) AS n_effective, requested_at
  FROM ad_requests
)
SELECT request_id, user_id, slot, n_effective,
       CASE WHEN slot NOT IN ('430548_1007', '430549_1007') THEN 'invalid_slot'
            WHEN n_effective < 1 THEN 'invalid_n' ELSE 'ok' END AS status,
       requested_at
FROM r
