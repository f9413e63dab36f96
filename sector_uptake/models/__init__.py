"""Statistical models: classifiers, calibration, share corrections, curves and forecasts."""
