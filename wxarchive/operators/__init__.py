"""DataFrame -> DataFrame operators over station lines and stored observations."""
