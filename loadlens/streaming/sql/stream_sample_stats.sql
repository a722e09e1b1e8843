SELECT * FROM polled_job_stats
