"""DataFrame-in, DataFrame-out operators: the library's public API."""
