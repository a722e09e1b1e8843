SELECT mode, n_clients, n_servers, reports,
    whole / reports / 1000 AS latency_ms,
    parts[1] / whole AS overhead_share,
    parts[2] / whole AS queue_share,
    parts[3] / whole AS compute_input_share,
    parts[4] / whole AS compute_infer_share,
    parts[5] / whole AS compute_output_share,
    parts[6] / whole AS outside_share,
    ['overhead', 'queue', 'compute_input', 'compute_infer', 'compute_output', 'outside']
        [list_position(parts, list_max(parts))] AS bottleneck
FROM (
    SELECT mode, n_clients, n_servers, count(*) AS reports, sum(avg_latency_us) AS whole,
        [
            sum(overhead_us), sum(queue_us),
            sum(compute_input_us), sum(compute_infer_us), sum(compute_output_us)
        ] AS stages,
        list_append(stages, whole - list_sum(stages)) AS parts
    FROM job_reports
    WHERE list_count(
        [overhead_us, queue_us, compute_input_us, compute_infer_us, compute_output_us]
    ) = 5
    GROUP BY mode, n_clients, n_servers
)
