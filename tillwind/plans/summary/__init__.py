"""Daily sales joined with daily weather, as a view, stored tables and chart series."""
