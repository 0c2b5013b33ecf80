"""Ready-made jobs over a folder of the service's Parquet tables.

Each job is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns its result as a DataFrame.  Jobs that
also write tables (versions, exports, audits, quarantines) write them under
:func:`scrubframe.session.output_root`.
"""
