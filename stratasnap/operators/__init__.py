"""DataFrame-to-DataFrame operators of the export, drift and audit jobs."""
