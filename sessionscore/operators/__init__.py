"""DataFrame transformations for features, decisions and reports."""
