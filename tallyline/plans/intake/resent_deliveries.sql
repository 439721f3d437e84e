WITH contents AS (
    SELECT delivery_id, min(received_at) AS received_at, count(*) AS total_rows,
           list_sort(list(struct_pack(
               company_id, location_id, user_id, created_at, product_area, event_action, device_os
           ))) AS events
    FROM usage_feed
    GROUP BY delivery_id
)
SELECT delivery_id, received_at, total_rows,
       first_value(delivery_id) OVER alike AS original_delivery_id,
       first_value(received_at) OVER alike AS original_received_at
FROM contents
WINDOW alike AS (PARTITION BY events ORDER BY received_at, delivery_id)
QUALIFY delivery_id <> original_delivery_id
