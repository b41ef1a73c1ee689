-- Feature stores after inserting every ad and user record whose key is absent.
WITH cur AS (
  SELECT store_name, entry_key, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY store_name, entry_key
                                 ORDER BY written_at DESC, (payload IS NOT NULL) DESC, payload DESC) AS rn
    FROM cache_entries WHERE store_name IN ('ad_features', 'user_features')
  ) WHERE rn = 1
), fresh AS (
  SELECT 'ad_features' AS store_name, CAST(adgroup_id AS VARCHAR) AS entry_key,
         CAST(json_object('price', CAST(price AS DOUBLE)) AS VARCHAR) AS payload
  FROM ad_feature WHERE adgroup_id IS NOT NULL
  UNION ALL
  SELECT 'user_features', CAST(user_id AS VARCHAR),
         CAST(json_object('cms_segid', cms_segid, 'cms_group_id', cms_group_id, 'final_gender_code', final_gender_code,
                          'age_level', age_level, 'shopping_level', shopping_level, 'occupation', occupation,
                          'pvalue_level', pvalue_level, 'new_user_class_level', new_user_class_level) AS VARCHAR)
  FROM user_profile WHERE user_id IS NOT NULL
)
SELECT store_name, entry_key, payload, false AS inserted FROM cur
UNION ALL
SELECT store_name, entry_key, payload, true AS inserted FROM fresh
WHERE (store_name, entry_key) NOT IN (SELECT store_name, entry_key FROM cur)
