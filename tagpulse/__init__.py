"""tagpulse: hashtag trend analytics over social-post topics, feeds and search results.

Every job is a ``DataFrame -> DataFrame`` transformation built from Spark's own
column functions, so the same code runs as a batch job over a landed table or as
a Structured Streaming query over a live topic.

Layout:

* ``tagpulse.functions`` - column expressions (tag lists, text, time labels, JSON helpers)
* ``tagpulse.sources``   - topic, feed-line and staging-folder readers and writers
* ``tagpulse.operators`` - record codecs, filters, counting and ranking, dedupe, validation
* ``tagpulse.streaming`` - checkpointed streaming jobs (running counts, per-batch rankings, ...)
* ``tagpulse.plans``     - end-to-end jobs with the signature ``(spark, base_dir) -> DataFrame``
"""

__version__ = "0.1.0"
