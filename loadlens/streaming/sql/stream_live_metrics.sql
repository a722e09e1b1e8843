SELECT * FROM collect_live_metrics
