"""DataFrame -> DataFrame operators; each module covers one area of the service."""
