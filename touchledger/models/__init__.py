"""Click, conversion and attribution models trained on the event log."""
