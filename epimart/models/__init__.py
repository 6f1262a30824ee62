"""Statistical models fitted across countries."""
