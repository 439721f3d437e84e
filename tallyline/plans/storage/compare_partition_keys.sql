WITH sizes(scheme, size) AS (
    SELECT 'date', count(*) FROM usage_events GROUP BY created_at::DATE
    UNION ALL SELECT 'month', count(*) FROM usage_events GROUP BY year(created_at), month(created_at)
    UNION ALL SELECT 'company_id', count(*) FROM usage_events GROUP BY company_id
    UNION ALL SELECT 'location_id', count(*) FROM usage_events GROUP BY location_id
    UNION ALL SELECT 'product_area', count(*) FROM usage_events GROUP BY product_area
    UNION ALL SELECT 'device_os', count(*) FROM usage_events GROUP BY device_os
    UNION ALL SELECT 'date_device', count(*) FROM usage_events GROUP BY created_at::DATE, device_os
)
SELECT scheme, count(*) AS partition_count, min(size) AS smallest_rows,
       list(size ORDER BY size)[(count(*) + 1) // 2] AS median_rows, max(size) AS largest_rows,
       max(size) / sum(size) AS largest_share
FROM sizes
GROUP BY scheme
