-- Exact-tag action counts per (item_kind, user_id, item_id), null ids as their own group.
SELECT 'category' AS item_kind, user_id, cate_id AS item_id,
       count(*) FILTER (WHERE btag = 'pv') AS pv, count(*) FILTER (WHERE btag = 'fav') AS fav,
       count(*) FILTER (WHERE btag = 'cart') AS cart, count(*) FILTER (WHERE btag = 'buy') AS buy
FROM behavior_log GROUP BY user_id, cate_id
UNION ALL
SELECT 'brand' AS item_kind, user_id, brand_id AS item_id,
       count(*) FILTER (WHERE btag = 'pv') AS pv, count(*) FILTER (WHERE btag = 'fav') AS fav,
       count(*) FILTER (WHERE btag = 'cart') AS cart, count(*) FILTER (WHERE btag = 'buy') AS buy
FROM behavior_log GROUP BY user_id, brand_id
