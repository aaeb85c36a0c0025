"""roomcast: room-booking analytics on Apache Spark.

The package cleans yearly booking registers into one typed table, profiles it,
trains and evaluates room classifiers, and serves capacity-based room
recommendations for whole tables (or streams) of requests.

Sub-packages:

* ``sources``   - table readers, spreadsheet-row alignment, JSON configuration, sinks
* ``functions`` - Column -> Column parsers and rules (times, Thai dates, room labels, ...)
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, joins, ranking, models)
* ``plans``     - end-to-end jobs, one function per published query
* ``streaming`` - Structured Streaming and incremental versions of the jobs
"""

__version__ = "0.1.0"
