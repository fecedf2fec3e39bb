"""Models trained on readings: daily profiles, forecasts, soft sensors and anomaly detection."""
