"""Retail analytics for orders, the product catalogue and customers."""
