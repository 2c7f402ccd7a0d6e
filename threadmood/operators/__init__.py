"""DataFrame-to-DataFrame transformations. None of them modifies the store."""
