"""Jobs that compose the operators and write their results to a warehouse."""
