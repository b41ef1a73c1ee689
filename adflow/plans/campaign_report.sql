-- Impressions, clicks and purchases credited to the latest earlier click, per campaign.
WITH clicks AS (
  SELECT i.user_id, a.cate_id, i.time_stamp, min(i.adgroup_id) AS adgroup_id
  FROM raw_sample i JOIN ad_feature a USING (adgroup_id)
  WHERE i.clk = 1 GROUP BY ALL
), bought AS (
  SELECT user_id, cate_id, time_stamp FROM behavior_log WHERE btag = 'buy'
), credited AS (
  SELECT c.adgroup_id, count(*) AS purchases
  FROM bought b ASOF JOIN clicks c
    ON b.user_id = c.user_id AND b.cate_id = c.cate_id AND b.time_stamp >= c.time_stamp
  GROUP BY c.adgroup_id
), shown AS (
  SELECT adgroup_id, count(*) AS impressions, count(*) FILTER (clk = 1) AS clicks FROM raw_sample GROUP BY adgroup_id
)
SELECT a.campaign_id, CAST(sum(coalesce(s.impressions, 0)) AS BIGINT) AS impressions,
       CAST(sum(coalesce(s.clicks, 0)) AS BIGINT) AS clicks,
       CAST(sum(coalesce(c.purchases, 0)) AS BIGINT) AS purchases
FROM ad_feature a FULL JOIN shown s ON a.adgroup_id = s.adgroup_id
LEFT JOIN credited c ON a.adgroup_id = c.adgroup_id
GROUP BY a.campaign_id
