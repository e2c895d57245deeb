"""pitwall: race-car telemetry analytics on Apache Spark.

Raw long-form sensor readings become dense, lap-numbered time series per car
and session; on top of them the library finds fastest laps, aligns cars by
distance along the lap, compares sector times and scores overtaking chances
for every pair of cars, in batch and as Structured Streaming jobs.  Uploaded
side files (CSV) are profiled and validated alongside.

Layout:

* ``pitwall.sources``   -- table readers with explicit schemas, CSV decoding
* ``pitwall.functions`` -- column expressions (parsing, geometry, scoring, text)
* ``pitwall.operators`` -- DataFrame -> DataFrame building blocks
* ``pitwall.plans``     -- whole jobs that read a folder of tables
* ``pitwall.streaming`` -- incremental versions of the preparation and scoring
"""

__version__ = "0.1.0"
