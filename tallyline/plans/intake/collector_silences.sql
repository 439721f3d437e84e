WITH gaps AS (
    SELECT collector,
           lag(received_at) OVER (PARTITION BY collector ORDER BY received_at) AS silent_from,
           received_at AS silent_until
    FROM usage_feed JOIN deliveries USING (delivery_id)
    WHERE collector IS NOT NULL
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM gaps
WHERE silent_until >= silent_from + INTERVAL 6 HOURS
