"""Runnable jobs: each ``job(spark, tables_dir)`` reads the stored tables under
``tables_dir``, applies operators with the job's parameters and returns a DataFrame.
Jobs that write tables or reports put them under ``hubscope.session.output_root``.
"""
