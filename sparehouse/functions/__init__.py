"""Column expressions that parse, standardise and format values. They never raise on invalid data."""
