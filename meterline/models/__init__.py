"""Models trained on historical trips: prediction, forecasting, clustering and anomaly detection."""
