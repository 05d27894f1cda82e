"""Complete jobs over a folder of tables: one function per report or task, each (spark, folder) -> DataFrame."""
