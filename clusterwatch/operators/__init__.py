"""DataFrame-to-DataFrame operators of the anomaly-detection workflow."""
