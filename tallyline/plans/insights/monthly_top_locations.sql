WITH standings AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start,
           row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, location_id)::INTEGER AS place,
           location_id, count(*) AS total_count
    FROM usage_events
    WHERE location_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY month_start, location_id
)
SELECT this.*, coalesce(previous.total_count, 0) AS previous_count, previous.place AS previous_place
FROM standings AS this
LEFT JOIN standings AS previous
    ON previous.location_id = this.location_id AND previous.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.place <= 20
