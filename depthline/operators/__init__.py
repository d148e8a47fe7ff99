"""DataFrame transforms. None requires all of an instrument's data to fit in a single task."""
