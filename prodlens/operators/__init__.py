"""DataFrame-to-DataFrame operators for product analytics and experiments."""
