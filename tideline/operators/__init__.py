"""DataFrame transformations. They may stage intermediate results, but never write output tables."""
