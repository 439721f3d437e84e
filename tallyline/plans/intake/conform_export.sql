WITH lines AS (
    SELECT DISTINCT * REPLACE (nullif(trim(location_id, ' '), '') AS location_id,
                               nullif(trim(created_at, ' '), '') AS created_at)
    FROM usage_export
),
converted AS (
    SELECT *, TRY_CAST(company_id AS INTEGER) AS company, TRY_CAST(location_id AS INTEGER) AS location,
           try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS moment
    FROM lines
)
SELECT line_no, company AS company_id, location AS location_id, user_id, moment::TIMESTAMPTZ AS created_at,
       product_area, event_action, platform AS device_os
FROM converted AS line
WHERE (line.company_id IS NULL OR company IS NOT NULL)
  AND (line.location_id IS NULL OR (location IS NOT NULL AND line.location_id SIMILAR TO '[+-]?[0-9]+'))
  AND (line.created_at IS NULL OR (year(moment) >= 1 AND strftime(moment, '%Y-%m-%d %H:%M:%S') = line.created_at))
