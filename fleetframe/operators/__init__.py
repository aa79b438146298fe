"""DataFrame-to-DataFrame transformations. None of them writes output."""
