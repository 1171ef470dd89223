"""Ready-made reports and whole jobs over a folder of raw feeds."""
