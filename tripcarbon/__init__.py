"""Trip carbon analytics on Spark.

Loads monthly taxi trip files whose schemas drift, cleans and deduplicates the
trips, enriches them with speed, calendar features and CO2 from an emission
factor lookup, audits data quality and reports each fleet's emissions.

Every step is a DataFrame transformation, so Catalyst prunes columns, pushes
filters to the Parquet scans and plans the shuffles; nothing loops over fleets
or years on the driver.
"""

from tripcarbon.schema import FLEETS, ReportWindow, TripSources

__all__ = ["FLEETS", "ReportWindow", "TripSources"]
