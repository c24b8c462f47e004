"""Document and URL filters that use only built-in Spark functions."""
