"""DataFrame -> DataFrame building blocks for port statistics."""
