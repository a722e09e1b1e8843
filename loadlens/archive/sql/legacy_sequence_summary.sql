SELECT namespace, run_name, sequence,
    count(*) AS repetitions,
    avg(p50_latency_ms) AS avg_latency_ms_mean,
    stddev_samp(p50_latency_ms) AS avg_latency_ms_std,
    avg(gpu_util_percent) AS gpu_util_percent_mean,
    stddev_samp(gpu_util_percent) AS gpu_util_percent_std,
    count(*) FILTER (mispaired) AS mispaired
FROM pair_files_by_position
JOIN results_file_means AS results USING (namespace, run_name, sequence)
JOIN live_file_means AS live USING (namespace, run_name, sequence)
WHERE usable AND results.repetition = results_repetition AND live.repetition = live_repetition
GROUP BY ALL
