"""Output sinks: the raw folder, the per-crawl outputs and the warehouse."""
