"""Raw scraped counters and gauges, and the measures that a metrics server derives from them."""
