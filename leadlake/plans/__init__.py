"""DataFrame transformations that define each layer and report."""
