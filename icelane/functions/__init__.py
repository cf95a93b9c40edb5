"""Column expression helpers. All modules except `solvers` use only built-in Spark functions."""
