"""Fast approximate queries that use bounded-size sketches to avoid shuffling all trips."""
