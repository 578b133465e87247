"""The four published tables, their transformations, and the jobs that write them."""
