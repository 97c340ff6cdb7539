SELECT
    arrival_id,
    [v IS NOT DISTINCT FROM vendor FOR v IN vendors] AS vendor_flags,
    vendor IS NOT NULL AND NOT list_contains(vendors, vendor) AS unlisted_vendor
FROM arrivals, (SELECT coalesce(list_sort(list_distinct(list(vendor))), []) AS vendors FROM records)
