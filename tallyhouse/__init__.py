"""tallyhouse: warehouse workloads expressed as Spark DataFrame jobs.

The package covers bulk loading of staged delimited files with error policies and
load history, JSON documents queried in place, table maintenance (merge, update,
delete, surrogate keys, column changes), an incremental game-log pipeline with
IP-range geolocation and local time, trail and place geometry on the sphere, and
decision-support queries. Every job is a plain DataFrame plan that Catalyst
optimises; Python only wires the plans together.
"""

__version__ = "0.1.0"
