"""DataFrame -> DataFrame building blocks: cleaning, lookups, features, ranking, quantiles."""
