"""End-to-end jobs.  Each public job takes ``(spark, source_dir)``, reads the
raw tables of ``source_dir`` and returns a DataFrame; jobs that must leave
tables, models or reports behind write them under ``forkrank.config.output_path``."""
