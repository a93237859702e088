"""Structured Streaming versions of the funnel, warehouse, cache, POI, identity
and profile jobs.  Sources are folders of Parquet files read in arrival order;
every job keeps its progress and state under a checkpoint folder, so a stopped
job resumes where it left off without losing or double counting rows."""
