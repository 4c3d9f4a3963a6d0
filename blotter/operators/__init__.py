"""DataFrame -> DataFrame operators over incident tables."""
