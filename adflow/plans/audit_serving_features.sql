-- Every stored or expected feature record with what is wrong with it.
WITH cur AS (
  SELECT store_name, entry_key, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY store_name, entry_key
                                 ORDER BY written_at DESC, (payload IS NOT NULL) DESC, payload DESC) AS rn
    FROM cache_entries WHERE store_name IN ('ad_features', 'user_features')
  ) WHERE rn = 1
), p AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS valid FROM cur
), q AS (
  SELECT *, CAST(CASE WHEN valid THEN payload END AS JSON) AS doc FROM p
), have AS (
  SELECT store_name, entry_key, valid,
         CASE WHEN store_name = 'ad_features' THEN CAST(TRY_CAST(doc ->> '$.price' AS DOUBLE) AS FLOAT) END AS price,
         CASE WHEN store_name = 'user_features' THEN TRY_CAST(doc ->> '$.cms_segid' AS INTEGER) END AS cms_segid,
         CASE WHEN store_name = 'user_features' THEN TRY_CAST(doc ->> '$.cms_group_id' AS INTEGER) END AS cms_group_id,
         CASE WHEN store_name = 'user_features' THEN TRY_CAST(doc ->> '$.final_gender_code' AS INTEGER) END AS final_gender_code,
         CASE WHEN store_name = 'user_features' THEN TRY_CAST(doc ->> '$.age_level' AS INTEGER) END AS age_level,
         CASE WHEN store_name = 'user_features' THEN TRY_CAST(doc ->> '$.shopping_level' AS INTEGER) END AS shopping_level,
         CASE WHEN store_name = 'user_features' THEN TRY_CAST(doc ->> '$.occupation' AS INTEGER) END AS occupation,
         CASE WHEN store_name = 'user_features' THEN TRY_CAST(doc ->> '$.pvalue_level' AS INTEGER) END AS pvalue_level,
         CASE WHEN store_name = 'user_features' THEN TRY_CAST(doc ->> '$.new_user_class_level' AS INTEGER) END AS new_user_class_level
  FROM q
), want AS (
  SELECT 'ad_features' AS store_name, CAST(adgroup_id AS VARCHAR) AS entry_key, price,
         NULL AS cms_segid, NULL AS cms_group_id, NULL AS final_gender_code, NULL AS age_level, NULL AS shopping_level, NULL AS occupation, NULL AS pvalue_level, NULL AS new_user_class_level
  FROM ad_feature WHERE adgroup_id IS NOT NULL
  UNION ALL
  SELECT 'user_features', CAST(user_id AS VARCHAR), NULL,
         cms_segid, cms_group_id, final_gender_code, age_level, shopping_level, occupation, pvalue_level, new_user_class_level
  FROM user_profile WHERE user_id IS NOT NULL
), compared AS (
  SELECT coalesce(h.store_name, w.store_name) AS store_name, coalesce(h.entry_key, w.entry_key) AS entry_key,
         h.entry_key IS NULL AS missing, w.entry_key IS NULL AS orphan, h.valid,
         list_filter([
           CASE WHEN h.age_level IS DISTINCT FROM w.age_level THEN 'age_level' END,
           CASE WHEN h.cms_group_id IS DISTINCT FROM w.cms_group_id THEN 'cms_group_id' END,
           CASE WHEN h.cms_segid IS DISTINCT FROM w.cms_segid THEN 'cms_segid' END,
           CASE WHEN h.final_gender_code IS DISTINCT FROM w.final_gender_code THEN 'final_gender_code' END,
           CASE WHEN h.new_user_class_level IS DISTINCT FROM w.new_user_class_level THEN 'new_user_class_level' END,
           CASE WHEN h.occupation IS DISTINCT FROM w.occupation THEN 'occupation' END,
           CASE WHEN h.price IS DISTINCT FROM w.price THEN 'price' END,
           CASE WHEN h.pvalue_level IS DISTINCT FROM w.pvalue_level THEN 'pvalue_level' END,
           CASE WHEN h.shopping_level IS DISTINCT FROM w.shopping_level THEN 'shopping_level' END
         ], lambda x: x IS NOT NULL) AS differing
  FROM have h FULL JOIN want w ON h.store_name = w.store_name AND h.entry_key = w.entry_key
), judged AS (
  SELECT *, CASE WHEN missing THEN 'missing' WHEN orphan THEN 'orphan' WHEN NOT valid THEN 'invalid'
                 WHEN len(differing) > 0 THEN 'stale' ELSE 'fresh' END AS status
  FROM compared
)
SELECT store_name, entry_key, status, CASE WHEN status = 'stale' THEN differing ELSE [] END AS stale_fields
FROM judged
