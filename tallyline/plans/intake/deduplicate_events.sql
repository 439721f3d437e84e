SELECT *, count(*) OVER same_event AS copies
FROM usage_feed
WINDOW same_event AS (PARTITION BY company_id, location_id, user_id, created_at, product_area, event_action, device_os)
QUALIFY row_number() OVER (same_event ORDER BY received_at, record_id) = 1
