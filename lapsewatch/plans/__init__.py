"""Jobs that read from storage, apply operators, publish the output and return a run report."""
