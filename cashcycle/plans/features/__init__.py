"""Payment-term, Incoterm, cash, calendar and point-in-time history features for the order book."""
