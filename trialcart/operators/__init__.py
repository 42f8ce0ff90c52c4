"""DataFrame -> DataFrame operators over basket lines and their dimensions."""
