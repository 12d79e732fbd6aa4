"""Labels, splits and inputs for the forecasting models."""
