"""parley: chat-archive analytics on Spark.

Reads exported message archives of many owners at once, repairs and links them into
conversations, and computes activity, volume-over-time and sentiment tables.  Every
operator is a lazy ``DataFrame -> DataFrame`` function; ``parley.plans`` wires them to
a folder of input tables.
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming"]
