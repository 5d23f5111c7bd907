"""DataFrame-to-DataFrame steps of the dataset, annotation and catalogue jobs."""
