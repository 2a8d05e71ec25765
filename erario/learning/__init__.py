"""Models for trends, forecasts, a chained index, clustering, name matching and anomalies."""
