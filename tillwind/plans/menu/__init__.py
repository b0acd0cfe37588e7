"""Menu analytics: sales, margins, ingredients and market basket analysis."""
