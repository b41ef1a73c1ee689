-- Distinct ads of each category and each non-null brand.
SELECT 'category' AS item_kind, cate_id AS item_id, count(DISTINCT adgroup_id) AS ads
FROM ad_feature WHERE cate_id IS NOT NULL AND adgroup_id IS NOT NULL GROUP BY cate_id
UNION ALL
SELECT 'brand' AS item_kind, brand_id AS item_id, count(DISTINCT adgroup_id) AS ads
FROM ad_feature WHERE brand_id IS NOT NULL AND adgroup_id IS NOT NULL GROUP BY brand_id
