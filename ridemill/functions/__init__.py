"""Column expressions that use only built-in Spark functions and so need no Python workers."""
