"""Writers: datasets, annotated transcripts, run reports, manifests and packages."""
