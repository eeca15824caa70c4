"""Named jobs: each reads a data folder and returns one DataFrame."""
