"""The order-line model, order table maintenance and change history."""
