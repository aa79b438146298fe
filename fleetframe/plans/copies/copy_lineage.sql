WITH RECURSIVE jobs AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, job_id) AS place FROM copy_jobs
), linked AS (
    SELECT job.*, parent.job_id AS parent_id,
           job.place = max(job.place) OVER (PARTITION BY job.dest_server_id, job.dest_db)
               AS is_current
    FROM jobs job ASOF LEFT JOIN jobs parent ON parent.dest_server_id = job.source_server_id
        AND parent.dest_db = job.source_db AND parent.place < job.place
), chains AS (
    SELECT job_id, job_id AS first_job_id, source_server_id AS origin_server_id,
           source_db AS origin_db, 1 AS hops
    FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT linked.job_id, first_job_id, origin_server_id, origin_db, hops + 1
    FROM linked JOIN chains ON chains.job_id = parent_id
), production AS (
    SELECT server_id FROM ${property_pivot} WHERE lower(environment) = 'prod'
)
SELECT chains.*, is_current,
       coalesce(origin_server_id IN (FROM production), false)
           AND dest_server_id NOT IN (FROM production) AS leaves_prod
FROM chains JOIN linked USING (job_id)
