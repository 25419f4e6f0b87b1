"""DataFrame-to-DataFrame operators: validation, typing, grouping, outages."""
