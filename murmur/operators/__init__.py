"""DataFrame -> DataFrame transformations: trends and tracking, cleaning, sentiment, language, enrichment."""
