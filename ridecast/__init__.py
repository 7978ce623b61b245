"""ridecast: validate timed trip events and enrich them with hourly weather, on Spark.

Modules:

* :mod:`ridecast.sources` reads trip Parquet and hourly weather feed files;
* :mod:`ridecast.functions` holds column expressions for time labels and rules;
* :mod:`ridecast.operators` validates, checks, joins and summarizes;
* :mod:`ridecast.sinks` writes quarantine datasets;
* :mod:`ridecast.plans` composes whole jobs over a folder of tables;
* :mod:`ridecast.streaming` runs the same work on arriving files.
"""

from ridecast.config import DEFAULT_ZONE, Period, TripLimits

__all__ = ["DEFAULT_ZONE", "Period", "TripLimits"]
