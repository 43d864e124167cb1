"""DataFrame transformations for cleaning, splitting, sampling, features and metrics."""
