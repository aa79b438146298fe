SELECT unnest(['StopOnError', 'SkipErrors']) AS error_policy, c_custkey,
       'customer-' || c_custkey || '-test' AS c_name, unnest([c_acctbal, 0]) AS c_acctbal
FROM (FROM customer WHERE c_acctbal IS NULL OR c_acctbal >= 0)
