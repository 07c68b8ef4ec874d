"""DataFrame-to-DataFrame operators over traffic records."""
