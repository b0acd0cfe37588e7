"""Data sources and sinks: source folders, the CSV stage, tables and the warehouse."""
