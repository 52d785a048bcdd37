"""Writers for archives, message topics and search indexes."""
