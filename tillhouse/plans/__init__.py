"""Jobs that write to a warehouse: loads, builds, refreshes and updates to the event fact table."""
