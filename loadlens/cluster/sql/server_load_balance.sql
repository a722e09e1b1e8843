WITH servers AS (
    SELECT job_id, mode, pod, avg(value) AS utilisation, bool_and(value = 0) AS is_idle
    FROM client_jobs
    JOIN (SELECT job_id, max(ts) AS last_poll_at FROM job_polls GROUP BY ALL) USING (job_id)
    JOIN clean_samples USING (namespace)
    WHERE metric = 'nv_gpu_utilization' AND pod IS NOT NULL
        AND created_at <= ts AND ts < last_poll_at
    GROUP BY ALL
)
SELECT job_id, mode, count(*) AS servers, count(*) FILTER (is_idle) AS idle_servers,
    min(utilisation) AS min_util, avg(utilisation) AS mean_util, max(utilisation) AS max_util,
    CASE WHEN mean_util > 0 THEN max_util / mean_util END AS imbalance
FROM servers
GROUP BY job_id, mode
