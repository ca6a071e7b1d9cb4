"""Model training, selection, calibration and persistence with Spark ML."""
