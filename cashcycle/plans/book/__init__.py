"""Maintenance and reporting for the stored invoice book."""
