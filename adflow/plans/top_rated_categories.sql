-- Each user's five best-rated categories, ties by smaller cate_id.
WITH r AS (
  SELECT user_id, cate_id,
         CAST(2 * least(count(*) FILTER (WHERE btag = 'pv'), 20)
            + 4 * least(count(*) FILTER (WHERE btag = 'fav'), 20)
            + 6 * least(count(*) FILTER (WHERE btag = 'cart'), 20)
            + 10 * least(count(*) FILTER (WHERE btag = 'buy'), 20) AS DOUBLE) / 10 AS rating
  FROM behavior_log WHERE user_id IS NOT NULL AND cate_id IS NOT NULL
  GROUP BY user_id, cate_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, cate_id) AS INTEGER) AS rank FROM r
)
SELECT user_id, rank, cate_id, rating FROM ranked WHERE rank <= 5
