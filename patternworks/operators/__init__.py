"""DataFrame -> DataFrame operators: activity facts, dimensions, graph, patterns, enrichment, experiments, quality."""
