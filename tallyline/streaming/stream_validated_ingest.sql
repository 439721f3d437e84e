SELECT DISTINCT * EXCLUDE (record_id, delivery_id, received_at), created_at::DATE AS event_date
FROM usage_feed
WHERE company_id IS NOT NULL AND created_at IS NOT NULL AND least(company_id, location_id, user_id) > 0
