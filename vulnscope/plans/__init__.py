"""Plans: the history load, the reporting datasets and runnable jobs."""
