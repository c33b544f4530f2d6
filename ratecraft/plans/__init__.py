"""End-to-end batch jobs that read from input paths, process the data and write the results."""
