"""Long-running and incremental jobs: the detection stream, the triage consumer
and bounded replays of stored feeds."""
