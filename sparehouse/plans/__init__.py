"""Framework for declaring tables, building them once per run and materializing intermediate results."""
