"""Domain-agnostic DataFrame operators: reshaping, joins, ordering, keys and graphs.

All operators assume that any key may be heavily skewed, and never send all rows of a hot key to a single task.
"""
