WITH remaining AS (
    FROM orders WHERE o_orderstatus IS DISTINCT FROM 'F'
), busy AS (
    SELECT o_custkey FROM remaining GROUP BY o_custkey HAVING count(*) > 4
), labels(script_no, label) AS (
    SELECT 1, o_orderpriority FROM remaining
    UNION ALL
    SELECT 2, if(o_custkey IS NULL, 'idle; masked', c_mktsegment)
    FROM customer LEFT JOIN busy ON o_custkey = c_custkey
    UNION ALL
    SELECT 4, o_orderstatus FROM remaining
)
SELECT script_no, label, count(*) AS row_count, false AS is_error FROM labels GROUP BY ALL
UNION ALL
SELECT 3, NULL, NULL, true
