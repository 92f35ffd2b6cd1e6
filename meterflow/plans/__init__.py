"""Ready-made trip reports and the jobs that run them over a warehouse folder."""
