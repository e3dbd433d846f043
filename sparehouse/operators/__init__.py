"""Generic DataFrame operators with no dealer-specific business logic.

Each is designed for skewed data, where one key may account for a large share of the rows.
"""
