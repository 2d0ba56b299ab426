"""Named jobs (spark, tables_dir) -> DataFrame that read whole tables and compose the operators."""
