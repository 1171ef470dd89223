"""Raw feeds with declared schemas, and their curation."""
