"""Build features, dictionaries and data quality reports from the supplier's raw catalogue."""
