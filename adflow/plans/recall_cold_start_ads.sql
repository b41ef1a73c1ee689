-- The 500 ads most clicked by a user's profile group, for users without shopping history.
WITH clicks AS (
  SELECT u.cms_group_id, i.adgroup_id, count(*) AS group_clicks
  FROM raw_sample i JOIN user_profile u USING (user_id)
  WHERE i.clk = 1 AND i.adgroup_id IN (SELECT adgroup_id FROM ad_feature)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cms_group_id ORDER BY group_clicks DESC, adgroup_id) AS ad_rank FROM clicks
)
SELECT u.user_id, r.adgroup_id, CAST(r.ad_rank AS INTEGER) AS ad_rank, r.group_clicks
FROM user_profile u JOIN ranked r USING (cms_group_id)
WHERE r.ad_rank <= 500
  AND NOT EXISTS (SELECT 1 FROM behavior_log b WHERE b.user_id = u.user_id AND b.cate_id IS NOT NULL)
