SELECT namespace, run_name, sequence, repetition,
    client_rows, live_rows, avg_latency_ms, p50_latency_ms, gpu_util_percent
FROM results_file_means
JOIN live_file_means USING (namespace, run_name, sequence, repetition)
