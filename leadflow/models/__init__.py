"""Models built on the service's records: outcome probabilities, volumes, caller anomalies and failure types."""
