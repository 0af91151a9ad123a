"""Term statistics, TF-IDF indexing and ranked keyword search as Spark DataFrame jobs.

Sub-packages:

* ``functions`` -- column expressions: the tokenizer, query splitting, value formats.
* ``sources``   -- readers and writers: file listings, raw lines, saved result lines, request logs.
* ``operators`` -- DataFrame operators: counting, weighting, searching, ranking, audits.
* ``plans``     -- whole jobs over a folder of tables, each a function of ``(spark, folder)``.
* ``streaming`` -- the same jobs kept current while rows arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
