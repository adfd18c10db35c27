"""Jobs: each reads a folder of input tables and returns its result DataFrame.

A job takes ``(spark, tables_dir)`` and optionally ``out_dir``; jobs that
write outputs put them in a new folder under the session's shared folder
unless ``out_dir`` is given, and never overwrite an existing path.
"""
