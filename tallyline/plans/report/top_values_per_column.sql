WITH cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE created_at)::VARCHAR FROM usage_events)
    ON COLUMNS(*) INTO NAME column_name VALUE key_value
)
SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name
           ORDER BY count(*) DESC, if(suffix(column_name, '_id'), TRY_CAST(key_value AS BIGINT), 0), key_value
       )::INTEGER AS place,
       key_value, count(*) AS total_count
FROM cells
GROUP BY column_name, key_value
QUALIFY place <= 20
