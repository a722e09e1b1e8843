SELECT namespace, metric, label_set, window_end, samples, increase
FROM counter_windows
