"""The star schema: dimensions, facts and the daily stock snapshot."""
