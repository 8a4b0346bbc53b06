"""DataFrame operators of the finding lifecycle."""
