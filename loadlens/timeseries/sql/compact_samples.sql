SELECT * EXCLUDE (listener, is_counter), ts::DATE AS day
FROM clean_samples
