"""Train product vectors, purchase models and action policies."""
