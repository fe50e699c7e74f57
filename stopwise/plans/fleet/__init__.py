"""Reports on vehicles."""
