"""Jobs: end-to-end plans that read landed data, store layers and report."""
