"""DataFrame-to-DataFrame transformations. Operators never write tables."""
