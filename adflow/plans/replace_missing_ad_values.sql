SELECT coalesce(adgroup_id, -1) AS adgroup_id,
       coalesce(cate_id, -1) AS cate_id,
       coalesce(campaign_id, -1) AS campaign_id,
       coalesce(customer_id, -1) AS customer_id,
       coalesce(brand_id, -1) AS brand_id,
       coalesce(price, CAST(-1 AS FLOAT)) AS price
FROM ad_feature
