WITH types AS (
    SELECT column_name AS target,
           MAP {'INTEGER': 'IntegerType', 'BIGINT': 'LongType', 'TIMESTAMP WITH TIME ZONE': 'TimestampType',
                'VARCHAR': 'StringType'}[column_type] AS type_name
    FROM (DESCRIBE usage_feed)
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM usage_feed) ON COLUMNS(*) INTO NAME target VALUE cell
)
SELECT target, 'expect_column_values_to_be_of_type' AS expectation_type, type_name, NULL::BIGINT AS min_value,
       NULL::BIGINT AS max_value
FROM types
UNION ALL
SELECT target, 'expect_column_values_to_not_be_null', NULL, NULL, NULL
FROM cells
GROUP BY target
HAVING count(*) = (SELECT count(*) FROM usage_feed)
UNION ALL
SELECT target, 'expect_column_values_to_be_unique', NULL, NULL, NULL
FROM cells
GROUP BY target
HAVING count(*) = count(DISTINCT cell)
UNION ALL
SELECT target, 'expect_column_values_to_be_between', NULL, min(TRY_CAST(cell AS BIGINT)), max(TRY_CAST(cell AS BIGINT))
FROM cells
JOIN types USING (target)
WHERE type_name IN ('IntegerType', 'LongType')
GROUP BY target
