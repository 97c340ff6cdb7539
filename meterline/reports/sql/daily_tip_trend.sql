WITH days AS (
    SELECT dropoff::DATE AS dropoff_date, drop_off_neighborhood AS borough, count(*) AS trips,
        avg(tip_amount) AS avg_tip
    FROM trips
    WHERE dropoff IS NOT NULL
    GROUP BY ALL
)
SELECT
    days.*,
    avg(t.tip_amount) FILTER (t.dropoff::DATE > dropoff_date - 7) AS avg_tip_7d,
    avg(t.tip_amount) FILTER (t.dropoff::DATE = dropoff_date - 7) AS avg_tip_week_before
FROM days
JOIN trips AS t ON t.drop_off_neighborhood IS NOT DISTINCT FROM borough
    AND t.dropoff::DATE BETWEEN dropoff_date - 7 AND dropoff_date
GROUP BY ALL
