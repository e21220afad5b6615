"""tablewright: table cleaning and text analysis on Apache Spark.

Subpackages:

* :mod:`tablewright.functions` -- Column expressions: lenient parsing, tokenisers,
  stop words, language rules, pair formats.
* :mod:`tablewright.sources` -- CSV, text and Parquet readers and writers, object-store
  settings, shared output folders.
* :mod:`tablewright.operators` -- DataFrame operators: cleaning, profiling, rating
  statistics, word counts, sampling, models.
* :mod:`tablewright.plans` -- the jobs, each a function of a session and a table folder.
* :mod:`tablewright.streaming` -- incremental and streaming versions of the jobs.
"""

__version__ = "0.1.0"
