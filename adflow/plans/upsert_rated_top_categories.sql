-- recall_cate after upserting each user's five best-rated categories.
WITH r AS (
  SELECT user_id, cate_id,
         CAST(2 * least(count(*) FILTER (WHERE btag = 'pv'), 20) + 4 * least(count(*) FILTER (WHERE btag = 'fav'), 20)
            + 6 * least(count(*) FILTER (WHERE btag = 'cart'), 20) + 10 * least(count(*) FILTER (WHERE btag = 'buy'), 20) AS DOUBLE) / 10 AS rating
  FROM behavior_log WHERE user_id IS NOT NULL AND cate_id IS NOT NULL GROUP BY user_id, cate_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, cate_id) AS rank FROM r
), lists AS (
  SELECT CAST(user_id AS VARCHAR) AS entry_key, '[' || string_agg(CAST(cate_id AS VARCHAR), ', ' ORDER BY rank) || ']' AS payload
  FROM ranked WHERE rank <= 5 GROUP BY user_id
), cur AS (
  SELECT entry_key, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_key ORDER BY written_at DESC, (payload IS NOT NULL) DESC, payload DESC) AS rn
    FROM cache_entries WHERE store_name = 'recall_cate'
  ) WHERE rn = 1
)
SELECT entry_key, payload, 'new' AS source FROM lists
UNION ALL
SELECT entry_key, payload, 'kept' AS source FROM cur WHERE entry_key NOT IN (SELECT entry_key FROM lists)
