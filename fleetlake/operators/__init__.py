"""DataFrame-in, DataFrame-out jobs over the shop tables."""
