"""Ready-to-run jobs.

Each job takes a SparkSession and the folder holding the restaurant tables, reads
only the tables it needs and returns the result DataFrame. Arguments that a report
takes (periods, search texts, thresholds) are keyword arguments whose defaults are the
back office's standard settings.
"""
