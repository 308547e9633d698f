"""DataFrame-to-DataFrame operators over customer tables."""
