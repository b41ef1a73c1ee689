-- Latest write of every key of the four hash stores; ties by greater payload, null smallest.
SELECT store_name, entry_key, payload, written_at, writes FROM (
  SELECT store_name, entry_key, payload, written_at,
         count(*) OVER (PARTITION BY store_name, entry_key) AS writes,
         row_number() OVER (PARTITION BY store_name, entry_key
                            ORDER BY written_at DESC, (payload IS NOT NULL) DESC, payload DESC) AS rn
  FROM cache_entries
  WHERE store_name IN ('ad_features', 'user_features', 'recall_cate', 'recall_brand')
) WHERE rn = 1
