"""Readers and writers: the typed bid log, raw log text, lookup lists,
geocoder answers, day-partitioned warehouse tables and report sinks."""
