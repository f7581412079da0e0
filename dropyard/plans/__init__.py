"""End-to-end jobs over one data folder. Every function here takes
``(spark, data_dir)`` (plus keyword parameters with defaults), reads the stored
tables and landed logs it needs with explicit schemas, runs the operators, writes
what the job must keep, and returns the job's result as a DataFrame."""
