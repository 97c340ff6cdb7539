SELECT
    * EXCLUDE (trip_type),
    CASE trip_type WHEN 'Street-hail' THEN 0 WHEN 'Dispatch' THEN 1 END
        AS ordered_through_phone_or_app
FROM records
