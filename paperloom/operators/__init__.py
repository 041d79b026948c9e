"""Individual DataFrame transformations and the indexes they search."""
