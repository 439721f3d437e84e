SELECT delivery_id, declared_rows, count(record_id) AS element_count,
       abs(count(record_id) - declared_rows) AS unexpected_count, coalesce(unexpected_count = 0, false) AS success
FROM usage_feed
FULL JOIN deliveries USING (delivery_id)
GROUP BY delivery_id, declared_rows
