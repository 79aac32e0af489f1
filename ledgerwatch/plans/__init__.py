"""Jobs over a folder of input tables: each takes (spark, tables_dir) and
returns a DataFrame.  Jobs that write tables put them under the session's
shared work folder (``spark.checkpoint.dir``) and return what they wrote."""
