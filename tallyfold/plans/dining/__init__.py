"""Restaurant sales and loyalty scheme analyses."""
