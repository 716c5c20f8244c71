"""DataFrame -> DataFrame operators, generic over keys and columns."""
