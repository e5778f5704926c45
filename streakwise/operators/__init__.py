"""DataFrame-to-DataFrame operators over the habit tables."""
