"""Named queries over a folder of input tables, and the jobs that write their results."""
