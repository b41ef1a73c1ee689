-- Each user's three best-rated brands, ties by smaller brand_id.
WITH r AS (
  SELECT user_id, brand_id,
         CAST(2 * least(count(*) FILTER (WHERE btag = 'pv'), 20)
            + 4 * least(count(*) FILTER (WHERE btag = 'fav'), 20)
            + 6 * least(count(*) FILTER (WHERE btag = 'cart'), 20)
            + 10 * least(count(*) FILTER (WHERE btag = 'buy'), 20) AS DOUBLE) / 10 AS rating
  FROM behavior_log WHERE user_id IS NOT NULL AND brand_id IS NOT NULL
  GROUP BY user_id, brand_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, brand_id) AS INTEGER) AS rank FROM r
)
SELECT user_id, rank, brand_id, rating FROM ranked WHERE rank <= 3
