-- Members of each canonical user key's recall_ads set with their first addition time.
SELECT user_id, adgroup_id, min(written_at) AS first_added FROM (
  SELECT TRY_CAST(entry_key AS BIGINT) AS user_id,
         TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) AS adgroup_id, written_at
  FROM cache_entries
  WHERE store_name = 'recall_ads' AND regexp_full_match(entry_key, '(0|[1-9][0-9]*)')
) WHERE user_id IS NOT NULL AND adgroup_id IS NOT NULL
GROUP BY user_id, adgroup_id
