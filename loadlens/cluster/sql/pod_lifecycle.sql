SELECT namespace, pod_name,
    count(*) AS sightings,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    min(ts) FILTER (phase = 'Running') AS first_running,
    date_diff('microsecond', first_seen, first_running) / 1e6 AS startup_s,
    last(phase ORDER BY ts, poll_id) AS last_phase,
    count(*) FILTER (phase <> phase_before) AS phase_changes
FROM (
    SELECT *,
        lag(phase) OVER (PARTITION BY namespace, pod_name ORDER BY ts, poll_id) AS phase_before
    FROM (
        SELECT DISTINCT namespace, pod_name, ts, poll_id, coalesce(phase, 'Unknown') AS phase
        FROM pod_snapshots
    )
)
GROUP BY namespace, pod_name
