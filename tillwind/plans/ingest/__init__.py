"""Load staged CSV files into the raw zones."""
