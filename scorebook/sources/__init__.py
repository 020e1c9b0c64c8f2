"""Readers: landed line tables, event-file directories and zip archives."""
