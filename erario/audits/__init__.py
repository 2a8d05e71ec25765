"""Data quality audits and anomaly detection for raw batches, the name lookup and payments."""
