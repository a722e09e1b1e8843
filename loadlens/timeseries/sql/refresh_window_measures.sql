SELECT namespace, window_end, envoy_overhead, total_latency, gpu_util
FROM window_overhead
FULL JOIN window_total_latency USING (namespace, window_end)
FULL JOIN window_gpu_util USING (namespace, window_end)
