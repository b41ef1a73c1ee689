SELECT pid,
       CAST(floor((1494691186 - time_stamp) / 86400.0) AS BIGINT) AS days_back,
       count(*) AS impressions,
       count(*) FILTER (clk = 1) AS clicks,
       count(*) FILTER (clk = 1) / count(*) AS ctr
FROM raw_sample
GROUP BY ALL
