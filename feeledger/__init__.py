"""Fee ledger on Spark.

Turns raw events of a social publishing protocol (a topic of JSON envelopes plus a
database snapshot) into a fee ledger: one row per paid purchase ("collect"), with the
payment split between the platform, a re-poster and the author. Batch and Structured
Streaming share the same DataFrame operators.
"""

__version__ = "0.1.0"
