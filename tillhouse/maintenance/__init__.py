"""Table maintenance: merges, change data capture, late-arriving history and reprocessing."""
