"""Whole queries: functions of (spark, tables_dir) over the input tables,
and the batch jobs over folders of text files and archives."""
