"""Models trained on historical data: risk, churn, segments, forecasts, suggestions and anomalies."""
