WITH screened AS (
    SELECT * EXCLUDE (record_id, delivery_id, received_at), received_at::DATE AS arrival_date,
           company_id IS NULL OR created_at IS NULL OR least(company_id, location_id, user_id) < 1 AS bad
    FROM usage_feed
), added AS (
    SELECT * EXCLUDE (arrival_date, bad), min(arrival_date) AS since
    FROM (FROM screened WHERE NOT bad UNION ALL BY NAME FROM usage_events)
    GROUP BY ALL
    HAVING count(*) = count(arrival_date)
), days AS (
    SELECT arrival_date, count(*) AS received_rows, count(*) FILTER (bad) AS bad_rows FROM screened GROUP BY ALL
), history AS (
    FROM days JOIN (FROM added UNION ALL BY NAME FROM usage_events) ON since IS NULL OR since <= arrival_date
), lists AS (
    SELECT arrival_date, array_to_string(list(location_id ORDER BY events DESC, location_id)[:20], ',') AS top_locations
    FROM (SELECT arrival_date, location_id, count(*) AS events FROM history WHERE location_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), figures AS (
    SELECT arrival_date, count(*) FILTER (since = arrival_date) AS added_rows,
           count(DISTINCT [company_id]) FILTER (product_area IN ('Timesheets', 'timesheets') AND day(created_at) <= 7)
               AS flagged,
           count(DISTINCT (location_id, device_os)) AS pairs
    FROM history
    GROUP BY ALL
)
SELECT days.*, coalesce(added_rows, 0) AS added_rows, coalesce(top_locations, '') AS top_locations,
       coalesce(flagged, 0) AS flagged_companies, coalesce(pairs, 0) AS location_device_pairs
FROM days LEFT JOIN figures USING (arrival_date) LEFT JOIN lists USING (arrival_date)
