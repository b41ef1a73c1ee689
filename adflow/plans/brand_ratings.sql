-- Rating of each (user_id, brand_id) pair: capped, weighted counts of exact tags.
SELECT user_id, brand_id,
       CAST(2 * least(count(*) FILTER (WHERE btag = 'pv'), 20)
          + 4 * least(count(*) FILTER (WHERE btag = 'fav'), 20)
          + 6 * least(count(*) FILTER (WHERE btag = 'cart'), 20)
          + 10 * least(count(*) FILTER (WHERE btag = 'buy'), 20) AS DOUBLE) / 10 AS rating
FROM behavior_log
GROUP BY user_id, brand_id
