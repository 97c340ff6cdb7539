-- Common table expressions over the standard tables, which every job's statement may use.
WITH RECURSIVE

-- Stored and arrived records, with NaN as null. Stored ones have no arrival_id.
all_records AS NOT MATERIALIZED (
    SELECT * REPLACE (
        if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(total_amount), NULL, total_amount) AS total_amount,
        if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge)
    FROM (FROM trip_arrivals UNION ALL BY NAME FROM raw_trips)
),
records AS (SELECT * EXCLUDE (arrival_id, arrived_at) FROM all_records WHERE arrival_id IS NULL),
arrivals AS (FROM all_records WHERE arrival_id IS NOT NULL),
distinct_records AS (SELECT DISTINCT * FROM records),

-- Delivered lines split into fields; null where the quoting is broken.
csv_lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM (
        SELECT
            file_name,
            line_no,
            line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
            CASE WHEN is_header AND starts_with(line_text, chr(65279))
                THEN line_text[2:] ELSE line_text END AS text
        FROM trip_csv_lines
    )
),
csv_headers AS (
    SELECT
        file_name,
        text AS header_text,
        CASE WHEN text = '' THEN [] ELSE coalesce(fields, []) END AS raw_names,
        [replace(lower(n), ' ', '_') FOR n IN raw_names] AS names,
        fields IS NULL OR list_unique(names) < len(names) AS bad_header
    FROM csv_lines
    WHERE is_header
),
csv_rows AS (
    SELECT
        *,
        CASE
            WHEN bad_header THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN list_bool_or([
                NOT regexp_full_match(
                    cells[list_position(names, n)], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                FOR n IN ['passenger_count', 'trip_distance', 'fare_amount', 'extra',
                          'tip_amount', 'total_amount', 'congestion_surcharge']
            ]) THEN 'bad_number'
        END AS reason
    FROM (
        SELECT *, [
            CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN f END FOR f IN fields
        ] AS cells
        FROM csv_lines JOIN csv_headers USING (file_name)
        WHERE NOT is_header AND text <> ''
    )
),
delivered_records AS (
    SELECT
        file_name,
        line_no,
        cells[list_position(names, 'vendor')] AS vendor,
        cells[list_position(names, 'lpep_pickup_datetime')] AS lpep_pickup_datetime,
        cells[list_position(names, 'lpep_dropoff_datetime')] AS lpep_dropoff_datetime,
        cells[list_position(names, 'store_and_fwd_flag')] AS store_and_fwd_flag,
        cells[list_position(names, 'rate_type')] AS rate_type,
        cells[list_position(names, 'pu_location')] AS pu_location,
        cells[list_position(names, 'do_location')] AS do_location,
        try_cast(cells[list_position(names, 'passenger_count')] AS DOUBLE) AS passenger_count,
        try_cast(cells[list_position(names, 'trip_distance')] AS DOUBLE) AS trip_distance,
        try_cast(cells[list_position(names, 'fare_amount')] AS DOUBLE) AS fare_amount,
        try_cast(cells[list_position(names, 'extra')] AS DOUBLE) AS extra,
        try_cast(cells[list_position(names, 'tip_amount')] AS DOUBLE) AS tip_amount,
        try_cast(cells[list_position(names, 'total_amount')] AS DOUBLE) AS total_amount,
        cells[list_position(names, 'payment_type')] AS payment_type,
        cells[list_position(names, 'trip_type')] AS trip_type,
        try_cast(cells[list_position(names, 'congestion_surcharge')] AS DOUBLE)
            AS congestion_surcharge,
        list_sort([
            n || '=' || cells[i] FOR n, i IN names
            IF cells[i] IS NOT NULL AND NOT list_contains(trip_columns, n)
        ]) AS other_fields
    FROM csv_rows, (SELECT list(column_name) AS trip_columns FROM (DESCRIBE raw_trips))
    WHERE reason IS NULL
),

-- The time texts that are valid, with the time that each one spells.
valid_times AS (
    SELECT text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS time
    FROM (
        SELECT unnest([lpep_pickup_datetime, lpep_dropoff_datetime]) AS text FROM all_records
        UNION SELECT unnest([lpep_pickup_datetime, lpep_dropoff_datetime]) FROM delivered_records
    )
    WHERE strftime(time, '%Y-%m-%d %H:%M:%S') = text AND year(time) > 0
),
delayed_arrivals AS (
    SELECT arrivals.*, epoch(arrived_at - time) AS delay
    FROM arrivals LEFT JOIN valid_times ON text = lpep_pickup_datetime
),

-- Several sets of records, told apart by `source`, with repairs and features.
featured AS NOT MATERIALIZED (
    SELECT
        sets.* EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime, congestion_surcharge) REPLACE (
            coalesce(abs(passenger_count), 1) AS passenger_count,
            abs(trip_distance) AS trip_distance,
            abs(fare_amount) AS fare_amount,
            coalesce(abs(extra), 0) AS extra,
            abs(tip_amount) AS tip_amount,
            abs(total_amount) AS total_amount),
        p.time AS pickup,
        d.time AS dropoff,
        string_split(do_location, ',')[1] AS drop_off_neighborhood,
        string_split(pu_location, ',')[1] AS pick_up_neighborhood,
        coalesce(isodow(p.time) >= 6, false) AS weekend,
        (day(p.time) + 6) // 7 AS week_number,
        epoch(d.time - p.time) AS date_range
    FROM (
        SELECT 'every stored' AS source, * FROM records
        UNION ALL BY NAME
        SELECT 'stored' AS source, * FROM distinct_records
        UNION ALL BY NAME
        SELECT DISTINCT 'arrived' AS source, * EXCLUDE (arrival_id, arrived_at) FROM arrivals
        UNION ALL BY NAME
        SELECT DISTINCT 'both' AS source, * EXCLUDE (arrival_id, arrived_at) FROM all_records
        UNION ALL BY NAME
        SELECT DISTINCT 'timely' AS source, * EXCLUDE (arrival_id, arrived_at, delay)
        FROM delayed_arrivals WHERE delay BETWEEN 0 AND 172800
        UNION ALL BY NAME
        SELECT DISTINCT 'delivered' AS source, * EXCLUDE (file_name, line_no) FROM delivered_records
    ) AS sets
    LEFT JOIN valid_times AS p ON p.text = lpep_pickup_datetime
    LEFT JOIN valid_times AS d ON d.text = lpep_dropoff_datetime
),
trips AS (FROM featured WHERE source = 'stored'),
timely_trips AS (FROM featured WHERE source = 'timely'),

-- The dictionaries and the encoded trips of each source.
source_codes AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY source, column_name ORDER BY original_value NULLS LAST) - 1 AS imputed_value
    FROM (
        SELECT DISTINCT
            source,
            unnest(['rate_type', 'location', 'location', 'payment_type']) AS column_name,
            unnest([rate_type, pu_location, do_location, payment_type]) AS original_value
        FROM featured
    )
),
fitted_codes AS (SELECT * EXCLUDE (source) FROM source_codes WHERE source = 'stored'),
fixed_codes(column_name, original_value, imputed_value) AS (
    VALUES
        ('store_and_fwd_flag', 'N', 0),
        ('store_and_fwd_flag', 'Y', 1),
        ('ordered_through_phone_or_app', 'Street-hail', 0),
        ('ordered_through_phone_or_app', 'Dispatch', 1)
),
encoded AS NOT MATERIALIZED (
    SELECT
        t.source,
        pickup AS lpep_pickup_datetime,
        dropoff AS lpep_dropoff_datetime,
        CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS store_and_fwd_flag,
        r.imputed_value AS rate_type,
        p.imputed_value AS pu_location,
        d.imputed_value AS do_location,
        passenger_count, trip_distance, fare_amount, extra, tip_amount, total_amount,
        y.imputed_value AS payment_type,
        drop_off_neighborhood, pick_up_neighborhood, weekend, week_number, date_range,
        [v IS NOT DISTINCT FROM vendor FOR v IN vendors] AS vendor_flags,
        CASE trip_type WHEN 'Street-hail' THEN 0 WHEN 'Dispatch' THEN 1 END
            AS ordered_through_phone_or_app,
        other_fields,
        t.do_location AS do_location_address,
        t.pu_location AS pu_location_address
    FROM featured AS t
    JOIN (SELECT source, list_sort(list_distinct(list(vendor))) AS vendors FROM featured GROUP BY 1)
        USING (source)
    LEFT JOIN source_codes AS r ON r.source = t.source AND r.column_name = 'rate_type'
        AND r.original_value IS NOT DISTINCT FROM t.rate_type
    LEFT JOIN source_codes AS p ON p.source = t.source AND p.column_name = 'location'
        AND p.original_value IS NOT DISTINCT FROM t.pu_location
    LEFT JOIN source_codes AS d ON d.source = t.source AND d.column_name = 'location'
        AND d.original_value IS NOT DISTINCT FROM t.do_location
    LEFT JOIN source_codes AS y ON y.source = t.source AND y.column_name = 'payment_type'
        AND y.original_value IS NOT DISTINCT FROM t.payment_type
),

-- The archive and what came with it.
archive AS (
    SELECT * REPLACE (
        if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(total_amount), NULL, total_amount) AS total_amount)
    FROM coded_trips
),
cached AS (
    SELECT
        city,
        if(isnan(longitude), NULL, longitude) AS longitude,
        if(isnan(latitude), NULL, latitude) AS latitude
    FROM gps_cache
),
zones AS (
    FROM cached WHERE longitude BETWEEN -31.75 AND -31.05 AND latitude BETWEEN 44.35 AND 44.85
),
lowest_codes AS (
    SELECT column_name, original_value, min(imputed_value) AS code FROM saved_codes GROUP BY ALL
),
enriched_archive AS (
    SELECT
        archive.*,
        d.original_value AS do_location_address,
        p.original_value AS pu_location_address,
        dc.longitude AS do_longitude, dc.latitude AS do_latitude,
        pc.longitude AS pu_longitude, pc.latitude AS pu_latitude
    FROM archive
    LEFT JOIN saved_codes AS d ON d.column_name = 'location' AND d.imputed_value = do_location
    LEFT JOIN saved_codes AS p ON p.column_name = 'location' AND p.imputed_value = pu_location
    LEFT JOIN cached AS dc ON dc.city = d.original_value
    LEFT JOIN cached AS pc ON pc.city = p.original_value
),
archive_boroughs AS (
    SELECT
        string_split(do_location_address, ',')[1] AS borough,
        count(*) AS trips,
        avg(tip_amount) AS avg_tip
    FROM enriched_archive
    GROUP BY ALL
),
archive_parties AS (
    SELECT
        passenger_count,
        count(*) AS trips,
        count(*) FILTER (tip_amount > 0) AS tipped_trips,
        CASE WHEN passenger_count < 7 AND tipped_trips > 0 THEN 100 * tipped_trips / trips END
            AS tip_percentage
    FROM archive
    WHERE passenger_count IS NOT NULL
    GROUP BY passenger_count
),

-- Addresses, and what the geocoder said about them.
addresses AS (
    SELECT
        address,
        replace(replace(address, ' ', '%20'), '/', ',') AS query_text,
        bool_or(arrived_at IS NULL) AS is_stored,
        min(arrived_at) AS first_seen
    FROM (SELECT unnest([pu_location, do_location]) AS address, arrived_at FROM all_records)
    WHERE address <> 'Unknown' AND NOT starts_with(address, 'Unknown,')
    GROUP BY ALL
),
reply_bodies AS (
    SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END::JSON AS body)
    FROM geocoder_replies
),
hits AS (
    SELECT
        reply_id, requested_at, query_text, hit_position,
        try_cast(hit ->> '$.longitude' AS DOUBLE) AS longitude,
        try_cast(hit ->> '$.latitude' AS DOUBLE) AS latitude
    FROM (
        SELECT *, unnest(elements) AS hit, generate_subscripts(elements, 1) AS hit_position
        FROM (SELECT *, json_extract(body, '$.data[*]') AS elements FROM reply_bodies)
        WHERE http_status = 200
    )
    WHERE json_type(hit, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(hit, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
reply_points AS (FROM hits WHERE hit_position = 1),
newest_points AS (
    FROM reply_points
    QUALIFY 1 = row_number() OVER (
        PARTITION BY query_text ORDER BY requested_at DESC, reply_id DESC)
),
answers AS (
    SELECT query_text, tries, longitude, latitude
    FROM (
        SELECT *, row_number() OVER (PARTITION BY query_text ORDER BY reply_id) AS tries
        FROM geocoder_replies
    )
    LEFT JOIN reply_points USING (reply_id, query_text)
    WHERE tries <= 3 AND http_status = 200
    QUALIFY tries = min(tries) OVER (PARTITION BY query_text)
),

-- The feed's records that were not stored yet, each as its earliest copy.
added_records AS (
    FROM all_records
    QUALIFY arrival_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY
            vendor, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, rate_type,
            pu_location, do_location, passenger_count, trip_distance, fare_amount, extra,
            tip_amount, total_amount, payment_type, trip_type, congestion_surcharge
        ORDER BY arrived_at NULLS FIRST, arrival_id)
)
