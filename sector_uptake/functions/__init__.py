"""Native, row-wise column expressions that are independent of the session time zone."""
