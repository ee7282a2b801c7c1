"""DataFrame-to-DataFrame building blocks: audience, activity, experiments, series, detectors, reports."""
