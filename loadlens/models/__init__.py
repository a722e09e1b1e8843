"""Statistical models of latency and autoscaling."""
