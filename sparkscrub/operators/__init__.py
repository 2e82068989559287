"""DataFrame -> DataFrame cleaning operators."""
