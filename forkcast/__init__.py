"""forkcast: rating analytics and collaborative-filtering recommendations on Spark.

Sub-packages:

* ``sources``   -- declared schemas, table readers, file round trips, job folders
* ``functions`` -- column expressions (rating parsing, UTC calendar parts, LIKE patterns)
* ``operators`` -- DataFrame operators (training table, profiles, encoding, similarity, factor models)
* ``plans``     -- end-to-end jobs, each a function of (spark, data_dir)
* ``streaming`` -- Structured Streaming jobs over the review feed
"""
