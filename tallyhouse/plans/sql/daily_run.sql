SELECT * FROM build_daily_metrics
