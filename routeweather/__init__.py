"""Flight-delay and precipitation analytics on Apache Spark.

The package turns landed flight records and raw responses of a daily
precipitation web service into a star schema (a route-day fact and flights,
dates and airports dimensions), stages it as CSV and publishes it to typed
tables.  Every operator is a function from DataFrames to DataFrames, so
Catalyst plans the whole job; only fetching and writing run actions.
"""

__version__ = "0.1.0"
