"""DataFrame -> DataFrame steps that the jobs are composed of."""
