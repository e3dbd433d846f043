"""Service, inventory, supplier, network and financial KPIs.

Each group of measures is defined once and can be aggregated at any grain. The monthly reports, branch ratings
and headline KPIs all call the same functions, which keeps their definitions consistent.
"""
