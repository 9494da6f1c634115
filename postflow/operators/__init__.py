"""DataFrame transforms. Each takes and returns a DataFrame and works on batch and streaming input alike."""
