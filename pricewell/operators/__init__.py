"""DataFrame -> DataFrame steps of the repricing, training and generation jobs."""
