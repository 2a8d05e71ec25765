"""Bronze-to-gold pipelines: cleaning, loading, models, data quality checks and orchestration."""
