"""DataFrame-to-DataFrame operators: preparation, clustering steps, similarity joins and audiences."""
