"""Models fitted to warehouse readings: baselines, estimation, classification and anomalies."""
