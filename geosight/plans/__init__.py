"""Named jobs.  Each ``name(spark, data_dir)`` reads the raw tables under
``data_dir`` and returns a DataFrame; the DataFrame-level functions beside
them take already loaded inputs so they compose into larger runs."""
