"""DataFrame -> DataFrame operators: quartiles, bands, detection, enrichment, review, quality."""
