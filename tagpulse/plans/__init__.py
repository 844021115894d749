"""End-to-end jobs.  Each ``*_jobs`` module holds functions of ``(spark, base_dir)`` that read
the landed tables under ``base_dir`` and return a DataFrame."""
