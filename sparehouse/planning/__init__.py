"""Inventory planning from the data mart: reorders, expediting, transfers, stocking and demand forecasting."""
