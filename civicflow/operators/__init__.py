"""DataFrame-to-DataFrame operators: transforms, checks, census counts and statistics."""
