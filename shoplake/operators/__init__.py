"""DataFrame -> DataFrame operators of the warehouse, shared by batch jobs and streams."""
