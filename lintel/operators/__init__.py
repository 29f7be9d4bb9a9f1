"""DataFrame transformations for cleaning, market statistics, scoring and reporting."""
