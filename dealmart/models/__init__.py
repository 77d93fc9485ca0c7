"""Statistical models over the typed views."""
