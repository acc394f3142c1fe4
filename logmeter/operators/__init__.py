"""DataFrame -> DataFrame operators shared by batch jobs, streaming and reports."""
