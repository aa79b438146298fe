WITH aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) > 3 AS is_old
    FROM orders
)
SELECT if(is_old, 'order_archive', 'orders') AS table_name, o_orderkey, o_custkey, o_orderstatus,
       if(is_old, NULL, o_orderpriority) AS o_orderpriority
FROM aged
UNION ALL VALUES ('orders', -1, NULL, 'a;--b', NULL), ('orders', -2, NULL, NULL, NULL)
