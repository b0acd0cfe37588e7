"""Conversions from the weather vendor's units to metric, using exact decimal arithmetic.

Each is defined once and exposed as both a column expression and a named SQL function.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwind.sources.warehouse import Warehouse

MEASURE_TYPE = "decimal(35,4)"

# Multiplying before dividing keeps 212 °F at exactly 100 °C.
_FORMULAS = {
    "fahrenheit_to_celsius": "({} - 32) * 5 / 9",
    "inch_to_millimeter": "{} * 25.4",
}


def _convert(name: str, column: str) -> Column:
    return F.expr(_FORMULAS[name].format(f"CAST({column} AS {MEASURE_TYPE})")).cast(
        MEASURE_TYPE
    )


def fahrenheit_to_celsius(column: str) -> Column:
    """Convert Fahrenheit to Celsius, rounding half away from zero to four decimal places."""
    return _convert("fahrenheit_to_celsius", column)


def inch_to_millimeter(column: str) -> Column:
    """Convert inches to millimeters, rounding half away from zero to four decimal places."""
    return _convert("inch_to_millimeter", column)


def register_conversions(warehouse: Warehouse) -> None:
    """Register the conversions as SQL functions in the analytics zone. Spark inlines the calls."""
    for name, formula in _FORMULAS.items():
        warehouse.sql(
            f"CREATE OR REPLACE FUNCTION {{analytics}}.{name}(amount {MEASURE_TYPE}) "
            f"RETURNS {MEASURE_TYPE} RETURN {formula.format('amount')}"
        )
