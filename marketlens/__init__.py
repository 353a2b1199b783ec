"""marketlens: a Spark analytics layer for a second-hand marketplace.

Raw monthly feeds (members, listings, searches, impressions, clicks,
purchases, notifications, lifecycle events) are staged into typed, keyed
tables and modelled into dimensions, facts and marts, with incremental
refresh, CSV loading, data-quality rules, sampling and streaming upkeep.
Everything is expressed with the DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
