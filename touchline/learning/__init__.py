"""Machine learning jobs: forecasting, style clustering, load anomaly detection and entity resolution."""
