"""Column expressions that use only Spark built-ins and never fail a job on an invalid value."""
