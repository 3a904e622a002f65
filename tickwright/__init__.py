"""Market ticks, candles, dashboards and price alerts on Apache Spark."""
