"""Reporting jobs for the catalog, sales and discounts."""
