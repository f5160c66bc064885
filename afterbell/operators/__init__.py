"""DataFrame-to-DataFrame transformations that take no storage paths and publish no output."""
