"""DataFrame-to-DataFrame steps of the downsampling job, for batch and streams."""
