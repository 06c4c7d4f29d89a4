"""End-to-end plans built from the operators: the daily rule and its companion jobs."""
