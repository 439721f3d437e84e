SELECT company_id,
    translate(trim(product_area, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS area,
       count(*) FILTER (day(created_at) <= 7) > 0 AS active_first_week
FROM usage_events
GROUP BY ALL
