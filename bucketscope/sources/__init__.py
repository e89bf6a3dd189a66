"""Readers for the raw inputs: inventory CSV lines, access-log lines and manifests."""
