SELECT namespace, run_name, sequence, repetition, line_no,
    unnest(['clients', 'servers', 'latency_ms', 'gpu_percent']) AS panel,
    ts,
    unnest([running_clients, running_servers, total_latency, gpu_util * 100]) AS value
FROM scan_live_rows
SEMI JOIN (FROM audit_result_files WHERE kind = 'results') USING (namespace, run_name, sequence)
