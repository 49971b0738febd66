"""Structured Streaming jobs over trip files as they arrive.

Arriving files are read by a file stream source (one file per micro-batch,
in arrival order); each stored layout has its own folder and schema.  The
file name identifies the file: it is joined to the static manifest, whose
``uri`` ends with the same name, to get ``file_id`` and ``period``.
"""
