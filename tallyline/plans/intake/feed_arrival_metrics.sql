WITH arrivals AS (
    SELECT *, epoch_us(received_at) - epoch_us(created_at) AS delay FROM usage_feed
)
SELECT received_at::DATE AS arrival_date, collector, count(DISTINCT delivery_id) AS deliveries, count(*) AS total_rows,
       count(*) FILTER (delay > 86400000000) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (created_at IS NULL) AS untimed_rows,
       max(delay // 1000000 - (delay % 1000000 < 0)::BIGINT) AS max_delay_seconds
FROM arrivals
LEFT JOIN deliveries USING (delivery_id)
GROUP BY arrival_date, collector
