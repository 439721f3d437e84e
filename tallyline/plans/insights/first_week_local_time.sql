WITH zones AS (
    SELECT company_id, time_zone
    FROM companies
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
),
events AS (
    SELECT usage_events.company_id, coalesce(time_zone, 'UTC') AS zone_used,
           if(product_area IN ('Timesheets', 'timesheets'), created_at, NULL) AS used_at
    FROM usage_events
    LEFT JOIN zones ON zones.company_id = usage_events.company_id
)
SELECT company_id, zone_used, count(*) FILTER (day(used_at) <= 7) > 0 AS active_utc,
       count(*) FILTER (day(timezone(zone_used, used_at)) <= 7) > 0 AS active_local
FROM events
GROUP BY company_id, zone_used
