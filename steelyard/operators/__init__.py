"""DataFrame operators: views, checks and command batches over workshop tables."""
