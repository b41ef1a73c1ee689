-- Impressions full-outer-joined to ads, then to users.
SELECT user_id, time_stamp, adgroup_id, pid, nonclk, clk, cate_id, campaign_id, customer_id, brand_id, price,
       cms_segid, cms_group_id, final_gender_code, age_level, pvalue_level, shopping_level, occupation, new_user_class_level
FROM raw_sample
FULL OUTER JOIN ad_feature USING (adgroup_id)
FULL OUTER JOIN user_profile USING (user_id)
