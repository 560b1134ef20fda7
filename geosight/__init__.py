"""geosight: Spark jobs for a warehouse of geolocated, time-stamped game sightings.

The package loads raw scanner extracts into deduplicated warehouse tables,
derives quality and league-rank flags from nested JSON, assigns sightings to
polygon geofences and reports species frequency, rarity and hour-of-day
activity inside and outside an event period.

Layout:

* ``sources``   -- explicit schemas, table readers and file sinks.
* ``functions`` -- column expressions (scores, flags, periods, geometry, display).
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, geofence join,
  species aggregates, surge counts, sketches, clustering).
* ``plans``     -- the named jobs users run, each a function of
  ``(spark, data_dir)`` or of DataFrames.
* ``streaming`` -- Structured Streaming versions of the loads and reports.
"""

__version__ = "0.1.0"
