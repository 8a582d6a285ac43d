"""DataFrame -> DataFrame operators of the library; none of them runs a job."""
