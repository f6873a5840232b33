"""Input readers, result table storage, and file import and export."""
