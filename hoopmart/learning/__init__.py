"""Models trained on the curated tables for forecasting, playing styles and anomaly detection."""
