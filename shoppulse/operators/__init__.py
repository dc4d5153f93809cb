"""DataFrame -> DataFrame building blocks of the shop analytics jobs."""
