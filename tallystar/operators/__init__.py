"""DataFrame-to-DataFrame transformations. Jobs decide what to persist and where."""
