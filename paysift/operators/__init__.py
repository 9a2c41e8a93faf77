"""DataFrame -> DataFrame transformations over payments, the registry and the log."""
