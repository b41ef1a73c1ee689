-- Every impression with the user's rating of its category and brand before that second.
WITH shown AS (
  SELECT row_number() OVER () AS n, i.user_id, i.adgroup_id, i.time_stamp, i.clk, a.cate_id, a.brand_id
  FROM raw_sample i LEFT JOIN ad_feature a ON i.adgroup_id = a.adgroup_id
), category AS (
  SELECT s.n, (2 * least(count(*) FILTER (b.btag = 'pv'), 20) + 4 * least(count(*) FILTER (b.btag = 'fav'), 20)
             + 6 * least(count(*) FILTER (b.btag = 'cart'), 20) + 10 * least(count(*) FILTER (b.btag = 'buy'), 20)) / 10.0 AS rating
  FROM shown s JOIN behavior_log b ON b.user_id = s.user_id AND b.cate_id = s.cate_id AND b.time_stamp < s.time_stamp
  GROUP BY s.n
), brand AS (
  SELECT s.n, (2 * least(count(*) FILTER (b.btag = 'pv'), 20) + 4 * least(count(*) FILTER (b.btag = 'fav'), 20)
             + 6 * least(count(*) FILTER (b.btag = 'cart'), 20) + 10 * least(count(*) FILTER (b.btag = 'buy'), 20)) / 10.0 AS rating
  FROM shown s JOIN behavior_log b ON b.user_id = s.user_id AND b.brand_id = s.brand_id AND b.time_stamp < s.time_stamp
  GROUP BY s.n
)
SELECT s.user_id, s.adgroup_id, s.time_stamp, s.clk,
       CAST(coalesce(c.rating, 0) AS DOUBLE) AS category_rating, CAST(coalesce(b.rating, 0) AS DOUBLE) AS brand_rating
FROM shown s LEFT JOIN category c USING (n) LEFT JOIN brand b USING (n)
