"""Jobs that write data: the lake extract, the two deliveries, the daily run and the exports.

Each job takes its run date and paths as arguments and is safe to rerun after an interruption.
"""
