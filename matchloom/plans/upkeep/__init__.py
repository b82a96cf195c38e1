"""Table maintenance: corrections, deletions and refreshes."""
