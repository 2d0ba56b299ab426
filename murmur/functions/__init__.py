"""Column expressions: text cleaning steps, time parsing, device class, hashtags."""
