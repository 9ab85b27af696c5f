"""End-to-end jobs.  Each job takes ``(spark, source_dir)``, reads the raw tables of that folder,
writes its side outputs to the session workspace and returns its main table."""
