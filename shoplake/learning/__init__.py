"""Models trained on silver orders: customer segmentation, repeat purchase prediction and anomaly detection."""
