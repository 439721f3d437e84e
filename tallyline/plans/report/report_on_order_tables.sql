SELECT task, group_id, l_returnflag, l_linestatus, total, active_first_week
FROM (
    (
        SELECT 'b' AS task, l_suppkey AS group_id, count(*) AS total
        FROM lineitem
        WHERE l_suppkey IS NOT NULL
        GROUP BY l_suppkey
        ORDER BY total DESC, l_suppkey
        LIMIT 20
    )
    UNION ALL BY NAME
    SELECT 'c' AS task, o_custkey AS group_id,
           count(*) FILTER (o_orderpriority IN ('1-URGENT', '2-HIGH') AND day(o_orderdate) <= 7) > 0
               AS active_first_week
    FROM orders
    GROUP BY o_custkey
    UNION ALL BY NAME
    SELECT 'd' AS task, l_returnflag, l_linestatus, count(*) AS total
    FROM lineitem
    GROUP BY l_returnflag, l_linestatus
)
