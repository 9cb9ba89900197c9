"""Models trained on warehouse data: segmentation, propensity, forecasting, offers and anomalies."""
