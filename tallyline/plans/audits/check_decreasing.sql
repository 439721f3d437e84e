WITH outcomes(task, element_count, unexpected_count) AS (
    SELECT 'usage_export', count(*), count(*) FILTER (rises)
    FROM (
        SELECT created_at > lag(created_at) OVER (ORDER BY line_no) AS rises
        FROM usage_export
        WHERE created_at IS NOT NULL
    )
    UNION ALL
    SELECT 'usage_feed', count(*), count(*) FILTER (rises)
    FROM (
        SELECT created_at > lag(created_at) OVER (ORDER BY received_at DESC, record_id DESC) AS rises
        FROM usage_feed
        WHERE created_at IS NOT NULL
    )
)
SELECT task, 0 AS seq, 'expect_column_values_to_be_decreasing' AS expectation_type, 'created_at' AS target,
       element_count, unexpected_count, unexpected_count = 0 AS success
FROM outcomes
