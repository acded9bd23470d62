"""hubscope: code-hosting analytics on Spark.

Star growth and audience analysis, contributor and review statistics, follow-graph
paths, keyword and file classification, and a tagged, searchable star catalog, all as
DataFrame operators that answer for every repository, user or group in one job.

Layout:

* ``sources``    declared schemas, table loading and the archive of raw API replies
* ``functions``  column helpers (UTC days, ranking, tokenizing, keyword scanning)
* ``operators``  DataFrame-to-DataFrame operators, grouped by domain
* ``plans``      runnable jobs ``job(spark, tables_dir)`` that read tables, apply
                 operators and write sinks
* ``streaming``  Structured Streaming versions of the catalog sync and activity feed
"""

__version__ = "0.1.0"
