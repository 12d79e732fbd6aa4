"""Order-to-cash analytics on Spark.

The package turns raw ERP and CRM exports into orders and invoices, derives features from them,
forecasts invoice schedules and payment dates, and evaluates those forecasts.
"""

__version__ = "0.1.0"
