"""Jobs that connect operators to the feeds, the store and export folders."""
