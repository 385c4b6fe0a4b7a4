"""Reading tables and stored detectors, writing result tables."""
