"""Sketches: fixed-size approximate summaries that are built per partition and then merged."""
