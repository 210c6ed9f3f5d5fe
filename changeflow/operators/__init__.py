"""DataFrame-to-DataFrame operators over change events and tables."""
