-- Frequency index of slot, spending-level and city-level values.
WITH c AS (
  SELECT 'pid' AS column_name, pid AS level, count(*) AS frequency FROM raw_sample WHERE pid IS NOT NULL GROUP BY pid
  UNION ALL
  SELECT 'pvalue_level', coalesce(CAST(pvalue_level AS VARCHAR), '-1'), count(*) FROM user_profile GROUP BY 2
  UNION ALL
  SELECT 'new_user_class_level', coalesce(CAST(new_user_class_level AS VARCHAR), '-1'), count(*) FROM user_profile GROUP BY 2
)
SELECT column_name, level, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, level) - 1 AS INTEGER) AS level_index
FROM c
