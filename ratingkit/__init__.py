"""ratingkit: Spark DataFrame jobs for user-movie rating data.

The package loads and cleans rating logs and catalogs, profiles and summarizes
them, makes repeatable stratified splits, fits ordered bias models tuned by
cross-validation, factorizes what they leave with ALS, clusters popular movies,
and keeps current-rating tables up to date in batch and streaming form.

Layout:

* ``functions`` - Column expressions (UTC calendar keys, text helpers).
* ``sources``   - readers and writers of tables, raw lines and text triples.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - jobs that take ``(spark, folder)`` and return a DataFrame.
* ``streaming`` - Structured Streaming jobs and their idempotent sinks.
"""

__version__ = "0.1.0"
