"""Writers for tab-separated output and top-words reports."""
