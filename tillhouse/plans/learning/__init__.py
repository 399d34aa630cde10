"""Models trained on orders: segmentation, repeat purchases, recommendations and forecasting."""
