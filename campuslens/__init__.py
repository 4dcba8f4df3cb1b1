"""campuslens: learning-management analytics on Apache Spark.

The package turns the raw exports of a learning-management system (nightly
dimension dumps, the daily request log, grading standards and user profiles
fetched from the web API, and the inputs of a bulk profile-photo run) into
reports and maintained tables.  Every job is a composition of DataFrame
operations, so Catalyst plans it and it runs unchanged from a laptop to a
large cluster.

Layout:

* ``sources``   - readers: snapshots, dump text, Feather, rosters, API records
* ``sinks``     - writers: snapshots, versioned state, CSV reports, outboxes
* ``functions`` - column expressions shared by the jobs
* ``operators`` - reusable DataFrame-to-DataFrame steps (joins, filters, folds)
* ``plans``     - end-to-end jobs, one function per report
* ``streaming`` - Structured Streaming jobs over landed request dumps
"""

__version__ = "0.1.0"
