"""Statistical models of exam results, fitted on Spark aggregates whose size does not grow with the fact count."""
