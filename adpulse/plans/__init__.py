"""Named jobs.  Each takes ``(spark, data_dir, ...)``, reads the tables it needs
from the data folder, composes operators and returns the result DataFrame.
Jobs whose work includes publishing (report text, JSON folders, quarantines,
warehouse and profile tables) always write it, to the path given or to a new
folder under ``adpulse.output.dir`` (else the checkpoint folder); relational
exports run only when a JDBC URL is given.

Module-level ``*_SQL`` constants state the same results in portable SQL over
views named after the tables; the test suite runs them in DuckDB.
"""
