"""Client-reported latency and throughput."""
