"""DataFrame -> DataFrame building blocks: decoders, de-duplication, reports, search, graphs."""
