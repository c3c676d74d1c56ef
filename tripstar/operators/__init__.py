"""DataFrame-to-DataFrame operators of the star loader."""
