"""Models for cost estimation, fault classification, anomaly detection, clustering, forecasting and root causes."""
