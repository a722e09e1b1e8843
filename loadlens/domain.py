"""Domain constants and key columns shared across the library.

A *run* repeats named *sequences*; a sequence is a list of *phases*. Each phase starts one *job* of
client pods, which is *polled* until it ends. A *namespace* is a test environment.
"""

# Serving modes: through a proxy to autoscaled servers, or directly to a fixed number of servers.
AUTOSCALED = "autoscaled"
BARE = "bare"

# Measures queried from the metrics server at every poll.
MEASURES = ("envoy_overhead", "gpu_util", "total_latency")

# Maximum time between a poll and its pod snapshot.
LISTING_SLACK_SECONDS = 60

SEQUENCE_KEY = ("run_id", "sequence")
REPETITION_KEY = (*SEQUENCE_KEY, "repetition")
PHASE_KEY = (*REPETITION_KEY, "phase_no")

# The launch settings that make jobs comparable.
CONFIGURATION_KEY = ("mode", "n_clients", "n_servers")

# Run folders are named with this prefix and their start time, so they sort chronologically.
RUN_PREFIX = "multiseq_"
