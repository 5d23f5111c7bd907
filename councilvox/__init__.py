"""Spark jobs for speaker identification over archives of recorded meetings.

The package turns labelled audio into chunked train, test and valid tables,
trains and evaluates a speaker classifier with MLlib, labels the speakers of
meeting transcripts while reporting failures as data, and keeps content-hashed
catalogues of datasets and models. Every job is a DataFrame plan; Python runs on
executors only where audio bytes must be decoded.

Layout:

* ``sources``   - readers of the raw tables and files (sessions, transcripts,
  audio, annotations, package listings).
* ``operators`` - DataFrame-to-DataFrame steps (chunking, pairing, splitting,
  outcomes, scoring, catalogues).
* ``functions`` - column expressions and small executor-side helpers.
* ``ml``        - feature extraction and the MLlib classifier.
* ``sinks``     - writers for datasets, transcripts, reports and packages.
* ``plans``     - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming variants of the ingest and annotation jobs.
"""

__version__ = "0.1.0"
