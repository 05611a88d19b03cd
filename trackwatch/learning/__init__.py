"""Machine learning models trained on the telemetry."""
