"""Named jobs and reports over a table root. Each takes (spark, root) and returns
a DataFrame; jobs that write tables put them under a new run folder."""
