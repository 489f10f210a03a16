"""DataFrame-to-DataFrame operators: row changes and table history."""
