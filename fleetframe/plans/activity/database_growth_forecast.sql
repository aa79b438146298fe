WITH points AS (
    SELECT DISTINCT server_id, db_name, used_pages,
           (epoch_us(polled_at) - epoch_us(TIMESTAMP '2025-04-09')) / 86400e6 AS day
    FROM db_polls WHERE used_pages IS NOT NULL
)
SELECT server_id, db_name, count(*) AS samples,
       if(abs(regr_slope(used_pages, day)) < 1e-6, 0, regr_slope(used_pages, day)) AS pages_per_day,
       regr_intercept(used_pages, day) AS forecast_pages
FROM points
GROUP BY server_id, db_name
HAVING count(*) >= 5
