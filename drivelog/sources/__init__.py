"""Sources: declared-schema table readers and file discovery."""
