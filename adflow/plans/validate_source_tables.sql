-- Rows of each source table that break a documented value or reference.
WITH judged AS (
  SELECT i.*,
         i.adgroup_id IN (SELECT adgroup_id FROM ad_feature WHERE adgroup_id IS NOT NULL) AS has_ad,
         i.user_id IN (SELECT user_id FROM user_profile WHERE user_id IS NOT NULL) AS has_profile,
         i.user_id IN (SELECT user_id FROM behavior_log WHERE user_id IS NOT NULL) AS has_behavior
  FROM raw_sample i
)
SELECT 'known_action' AS rule, 'behavior_log' AS table_name, count(*) AS rows_checked,
       count(*) FILTER (coalesce(btag, '') NOT IN ('pv', 'fav', 'cart', 'buy')) AS violations
FROM behavior_log
UNION ALL
SELECT 'known_slot', 'raw_sample', count(*), count(*) FILTER (coalesce(pid, '') NOT IN ('430548_1007', '430549_1007')) FROM judged
UNION ALL
SELECT 'one_outcome', 'raw_sample', count(*),
       count(*) - count(*) FILTER ((clk = 1 AND nonclk = 0) OR (clk = 0 AND nonclk = 1)) FROM judged
UNION ALL
SELECT 'ad_described', 'raw_sample', count(*), count(*) - count(*) FILTER (has_ad) FROM judged
UNION ALL
SELECT 'user_described', 'raw_sample', count(*), count(*) - count(*) FILTER (has_profile) FROM judged
UNION ALL
SELECT 'user_active', 'raw_sample', count(*), count(*) - count(*) FILTER (has_behavior) FROM judged
UNION ALL
SELECT 'known_gender', 'user_profile', count(*), count(*) - count(*) FILTER (final_gender_code IN (1, 2)) FROM user_profile
UNION ALL
SELECT 'known_levels', 'user_profile', count(*),
       count(*) FILTER (pvalue_level NOT BETWEEN 1 AND 3 OR new_user_class_level NOT BETWEEN 1 AND 4) FROM user_profile
