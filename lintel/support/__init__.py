"""Small helpers for storage, concurrent actions and numpy work inside tasks."""
