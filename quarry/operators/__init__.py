"""DataFrame-in, DataFrame-out jobs of the harvest, the catalog and the download log."""
