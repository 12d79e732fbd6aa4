"""Forecasts of payment dates, invoice schedules and cash flow."""
