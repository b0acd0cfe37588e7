"""Analysis of the impact of weather on sales across all cities."""
