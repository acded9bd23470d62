"""Sources: declared schemas, stored tables and the archive of raw API replies."""
