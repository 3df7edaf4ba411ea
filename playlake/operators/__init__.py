"""DataFrame-to-DataFrame building blocks; keys, orders and columns are parameters."""
