"""The report jobs. Each job takes a session and the folder holding the tables
and returns a lazy DataFrame; the pure DataFrame steps beside them can be
reused on any table with the same columns."""
