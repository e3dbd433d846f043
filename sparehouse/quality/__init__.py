"""Data quality: the rule catalogue, rule execution, and reports that help the data steward prioritise fixes."""
