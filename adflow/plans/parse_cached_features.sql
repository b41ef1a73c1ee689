-- Current ad and user feature values parsed from JSON, with a validity flag.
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
)
SELECT store_name, entry_key,
       TRY_CAST(regexp_replace(entry_key, '^\s+|\s+$', '', 'g') AS BIGINT) AS id,
       valid,
       CASE WHEN valid AND store_name = 'ad_features' THEN TRY_CAST(doc ->> '$.price' AS DOUBLE) END AS price,
       CASE WHEN valid AND store_name = 'user_features' THEN TRY_CAST(doc ->> '$.cms_segid' AS INTEGER) END AS cms_segid,
       CASE WHEN valid AND store_name = 'user_features' THEN TRY_CAST(doc ->> '$.cms_group_id' AS INTEGER) END AS cms_group_id,
       CASE WHEN valid AND store_name = 'user_features' THEN TRY_CAST(doc ->> '$.final_gender_code' AS INTEGER) END AS final_gender_code,
       CASE WHEN valid AND store_name = 'user_features' THEN TRY_CAST(doc ->> '$.age_level' AS INTEGER) END AS age_level,
       CASE WHEN valid AND store_name = 'user_features' THEN TRY_CAST(doc ->> '$.shopping_level' AS INTEGER) END AS shopping_level,
       CASE WHEN valid AND store_name = 'user_features' THEN TRY_CAST(doc ->> '$.occupation' AS INTEGER) END AS occupation,
       CASE WHEN valid AND store_name = 'user_features' THEN TRY_CAST(doc ->> '$.pvalue_level' AS INTEGER) END AS pvalue_level,
       CASE WHEN valid AND store_name = 'user_features' THEN TRY_CAST(doc ->> '$.new_user_class_level' AS INTEGER) END AS new_user_class_level
FROM q
