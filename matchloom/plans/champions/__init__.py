"""Champion performance statistics: individual results, synergies and matchups."""
