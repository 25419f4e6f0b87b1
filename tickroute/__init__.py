"""tickroute: keyed price-bar routing on Spark.

Reads broker envelopes of open/high/low/close price bars (from Kafka or from a
replay archive), validates and types them, groups them per routing key and
time interval, renders each group as a JSON request for the host that the key
selects, and delivers the requests.  The same DataFrame operators serve batch
tables and Structured Streaming.
"""

__version__ = "0.1.0"
