"""cyberpulse: Spark-native analytics for geolocated network-attack events.

The library decodes and cleans JSON attack feeds, counts attacks by type and
country over running, tumbling, hopping and tick-based windows, tracks which
locations are under attack, and scores geographic hot spots with the
Getis-Ord Gi* statistic.  Every operator is a plain function from DataFrame to
DataFrame, so the same code runs over batch history and over Structured
Streaming micro-batches.
"""

__all__ = ["session", "schemas"]
