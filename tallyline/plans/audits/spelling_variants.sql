WITH spellings AS (
    SELECT column_name, spelling,
           translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           count(*) AS total_events
    FROM (UNPIVOT usage_events ON product_area, device_os INTO NAME column_name VALUE spelling)
    GROUP BY ALL
)
SELECT *, sum(total_events) OVER (PARTITION BY column_name, folded)::BIGINT AS family_events,
       first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY total_events DESC, spelling)
           AS usual_spelling
FROM spellings
