"""gridmeter: smart-meter analytics on Apache Spark.

Composable DataFrame operators that ingest, check and enrich interval
readings from electricity meters, then compute load profiles, sustained
high-load runs, anomaly rates, time-of-use bills and cumulative energy for
any number of meters.  Everything runs as Spark DataFrame plans, so the
same code serves a laptop and a large cluster.
"""

__version__ = "0.1.0"
