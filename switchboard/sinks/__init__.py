"""Publishing results so readers see whole snapshots."""
