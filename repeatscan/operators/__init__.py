"""DataFrame transformations, each of which can be used independently."""
