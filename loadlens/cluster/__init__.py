"""Analysis of container cluster data: job status, pod listings and server readiness."""
