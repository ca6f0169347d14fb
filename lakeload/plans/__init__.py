"""Load flows and reports.  Every public function taking ``(spark, data_dir)``
reads the named tables under ``data_dir`` and returns a DataFrame."""
