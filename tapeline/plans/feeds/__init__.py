"""Reports on the raw feeds: parsed contents and delivery quality."""
