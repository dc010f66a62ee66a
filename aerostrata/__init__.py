"""A PySpark data lake for flight records, with bronze, silver and gold layers."""
