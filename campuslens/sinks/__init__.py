"""Writers: snapshots, versioned state, CSV reports and outboxes."""
