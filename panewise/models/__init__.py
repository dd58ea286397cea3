"""Models fitted on stored events: baselines, predictions, forecasts and anomaly detection."""
