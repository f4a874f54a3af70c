"""Domain jobs. Each public ``(spark, root)`` function reads the raw tables under
``root`` and returns the job's result as a lazy DataFrame."""
