"""spokeline: bike-trip and sensor-document data jobs built on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (number and time parsing, JSON encode/decode).
* ``sources``   - readers and writers: trip CSV folders, JSON document lines,
  topic logs (Kafka or a Parquet folder with the same columns).
* ``operators`` - DataFrame -> DataFrame transforms: trip typing and validation,
  reports, message encoding/decoding, consumer offsets, document flattening.
* ``plans``     - batch jobs and dataset-level entry points over a data folder.
* ``streaming`` - Structured Streaming jobs: consumers, replays, running reports,
  incremental ingest.
"""

__version__ = "0.1.0"
