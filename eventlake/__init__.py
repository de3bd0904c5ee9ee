"""eventlake: hourly code-hosting activity archives as bronze, silver and gold Spark tables."""

__version__ = "0.1.0"
