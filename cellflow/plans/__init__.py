"""Named jobs: each reads the feed and reference tables from a data folder and
returns the job's result as a DataFrame (batch), or runs a stream to completion
and returns what it wrote."""
