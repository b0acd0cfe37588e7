"""Sales by city, franchise, truck and location."""
