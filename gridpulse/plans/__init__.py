"""Multi-step dataflows: the layered daily refresh, exports and incremental loads."""
