"""Standard channel reports and their chart series."""
