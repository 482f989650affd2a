"""Named jobs that read the source tables and store or return results."""
