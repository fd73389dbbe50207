"""DataFrame-to-DataFrame operators over meter readings."""
