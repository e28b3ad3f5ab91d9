"""Features, predictions, forecasting and patient segmentation. Models train on historical data and score later data."""
