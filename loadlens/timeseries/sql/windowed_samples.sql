SELECT *, time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * unnest(range(1, 7))) AS window_end
FROM clean_samples
