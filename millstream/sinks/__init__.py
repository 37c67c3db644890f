"""Writers: partitioned tables, topics, snapshots, webhooks and text outputs."""
