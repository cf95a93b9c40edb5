"""Reports on the stored cargo statistics."""
