"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Jobs whose purpose is to write (archives, saved tables, sinks) write into a
fresh folder below the session's shared checkpoint folder and return what
they wrote, read back.
"""
