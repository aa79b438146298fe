WITH totals AS (
    SELECT o_custkey, count(*) FILTER (o_orderstatus = 'O') AS open_orders,
           bool_or(o_orderpriority = '1-URGENT') AS is_urgent
    FROM orders
    WHERE o_custkey IS NOT NULL
    GROUP BY o_custkey
)
SELECT o_custkey AS c_custkey, if(is_urgent, 'masked', c_name) AS c_name, c_mktsegment, open_orders
FROM totals LEFT JOIN customer ON c_custkey = o_custkey
WHERE open_orders > 0
