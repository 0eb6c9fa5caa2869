"""Domain models, one module per feed.

Every module has two kinds of functions:

* models, ``DataFrame -> DataFrame``, lazy and free of I/O;
* jobs, ``(spark, source_dir) -> DataFrame``, which read the landed tables
  under ``source_dir``, run the models and persist what must be persisted.
"""
