"""Job entry points that read landed data and write to a warehouse. All jobs are safe to rerun."""
