"""DataFrame operators: envelope parsing, change application, merges, history,
quality rules, contracts, aggregates and sketches."""
