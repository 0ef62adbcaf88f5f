"""DataFrame -> DataFrame transforms; they do no I/O."""
