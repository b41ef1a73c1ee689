"""End-to-end jobs.  Each public job is a function of ``(spark, data_dir)``
reading the tables below ``data_dir``; the building blocks beneath take and
return DataFrames so they compose with other sources."""
