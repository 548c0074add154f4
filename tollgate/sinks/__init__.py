"""Published tables: versioned, committed together, or appended."""
