WITH usual AS (
    SELECT column_name, value, count(*) / (SELECT count(*) FROM usage_events) AS share
    FROM usage_events UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_area, event_action, device_os))
    GROUP BY column_name, value
), daily AS (
    SELECT received_at::DATE AS arrival_date, column_name, value, count(*) AS events,
           count(*) / sum(count(*)) OVER (PARTITION BY arrival_date, column_name) AS share
    FROM usage_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_area, event_action, device_os))
    GROUP BY arrival_date, column_name, value
)
SELECT arrival_date, daily.column_name,
       sum(events)::BIGINT AS total_rows,
       count(*) FILTER (usual.share IS NULL) AS new_values,
       coalesce(sum(events) FILTER (usual.share IS NULL), 0)::BIGINT AS new_rows,
       sum(least(daily.share, coalesce(usual.share, 0))) AS overlap
FROM daily
LEFT JOIN usual ON usual.column_name = daily.column_name AND usual.value IS NOT DISTINCT FROM daily.value
GROUP BY arrival_date, daily.column_name
