"""Clean raw headers, lines and opportunities into typed orders and invoices."""
