"""Table definitions for the three layers: `staged` (raw), `source` (typed, keyed) and `star`."""
