SELECT
    arrived_at::DATE AS arrival_date,
    vendor,
    count(*) FILTER (delay BETWEEN 0 AND 172800) AS on_time,
    count(*) FILTER (delay > 172800) AS late,
    count(*) FILTER (delay < 0) AS from_future,
    count(*) FILTER (delay IS NULL) AS untimed,
    count(*) FILTER (delay > 172800 AND store_and_fwd_flag = 'Y') AS late_forwarded
FROM delayed_arrivals
GROUP BY ALL
