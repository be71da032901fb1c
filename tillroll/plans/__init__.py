"""Named jobs over a folder of extracts: one function per report, each taking (spark, folder)."""
