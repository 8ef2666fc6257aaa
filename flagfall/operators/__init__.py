"""DataFrame transformations from raw trips to marts."""
